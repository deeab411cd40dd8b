"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard.session import fresh_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs no more than the tasks since
    the last stored table.
    """
    spark = df.sparkSession
    path = fresh_path(spark, f"corpus/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null.

    Each word becomes one letter to count, so no list of a long text's words is held.
    """
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(marks) - F.length(F.replace(marks, F.lit("x"), F.lit(""))), F.lit(0)).cast("long")


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``max_bytes``.

    A longer text is a block of its own, so memory follows the longest text and
    not the number of rows that Spark puts into a batch.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
