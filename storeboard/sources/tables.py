"""Typed table reads and replacing or partition-wise writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeboard import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one shop table with its declared schema (never an inferred one)."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class ShopTables:
    """The shop tables under one folder, each read lazily with its schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def with_month(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Add the ``month`` partition column: the first day of the day's month."""
    return df.withColumn("month", F.trunc(F.col(day_col), "month"))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing whatever was stored there before.

    Where a table stands, the new one is first written beside it.  So if its calculation
    fails or is stopped, the old table stays readable; only the finished rows are copied over."""
    spark, beside = df.sparkSession, None
    if path_exists(spark, path):
        beside = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
        _writer(df, partition_by).parquet(beside)
        df = spark.read.schema(df.schema).parquet(beside)
    _writer(df, partition_by).mode("overwrite").parquet(path)
    if beside:
        remove_own_path(spark, beside)


def _writer(df: DataFrame, partition_by: list[str] | None) -> DataFrameWriter:
    return df.write.partitionBy(*partition_by) if partition_by else df.write


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; the others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_stored_schema(schema: StructType, partition_cols: dict | None = None) -> StructType:
    return StructType(list(schema.fields) + [
        f for f in (partition_cols or {}).values() if f.name not in schema.fieldNames()
    ])


def read_stored(spark: SparkSession, path: str, schema: StructType, partition_cols: dict | None = None) -> DataFrame:
    """Read back a stored table, partition columns included, with a fixed schema."""
    return spark.read.schema(read_stored_schema(schema, partition_cols)).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def swap_folder(spark: SparkSession, source: str, target: str, replaced: str) -> None:
    """Move the folder ``source`` to ``target``; what stood there is moved to ``replaced``."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    source, target, replaced = to_path(source), to_path(target), to_path(replaced)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    for old, new in ((target, replaced), (source, target)):
        fs.mkdirs(new.getParent())
        if fs.exists(old) and not fs.rename(old, new):
            raise OSError(f"{old} could not be moved to {new}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path``, none if it doesn't exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file that marks a step as done."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, True).close()
