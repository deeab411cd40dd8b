"""Continuous loads of fact deliveries with Structured Streaming.

Delivery files are read as a file stream with the declared schema.  Each
micro-batch is merged into the stored, month-partitioned fact table by key
(see :func:`storeboard.plans.loads.merge_facts`): only the months a batch
touches are rewritten, and the merge is idempotent, so a batch replayed after
a failure, a stop and restart, or files arriving in any order all lead to the
same table.  Progress is recorded in the checkpoint folder, so no file is
processed twice and none is lost.  Late rows of any age are merged like any
other; there is no watermark because a correction can arrive months later.

Derived results (daily revenue, monthly site activity, the dashboard feed) are
refreshed inside the same micro-batch from the stored current rows, for the
months the batch touched.  Corrections therefore replace earlier values
instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard.plans import loads
from storeboard.sources import tables

BatchHook = Callable[[SparkSession, DataFrame, list], None]


def start_fact_stream(spark: SparkSession, kind: str, source_dir: str, table_path: str, checkpoint: str,
                      quarantine_path: str, max_files_per_trigger: int | None = None,
                      on_batch: list[BatchHook] = (), available_now: bool = True):
    """Start the continuous load of ``kind`` (``sales_day`` or ``wsite_day``).

    Returns the running :class:`StreamingQuery`.  ``on_batch`` hooks run after
    each merge with the months the batch touched."""
    schema, key, _ = loads.FACTS[kind]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).persist()
        bad = loads.null_key_rows(typed, key)
        bad.withColumn("stream_batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("stream_batch").parquet(quarantine_path)
        loads.merge_facts(spark, kind, table_path, typed)
        months = loads.touched_months(typed)
        for hook in on_batch:
            hook(spark, typed, months)
        typed.unpersist()

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_idle(query) -> None:
    """Process everything available now, then return; raises on failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refresh_months(spark: SparkSession, table_path: str, months: list, compute: Callable[[DataFrame], DataFrame],
                   source: DataFrame) -> None:
    """Recompute a month-partitioned result for ``months`` from ``source``
    (the stored current rows of these months) and replace just those months."""
    if not months:
        return
    result = compute(source)
    if "month" not in result.columns:
        result = tables.with_month(result)
    tables.replace_partitions(result, table_path, ["month"])
