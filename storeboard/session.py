"""Session helpers: building a session, the reporting date and the work folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

AS_OF_CONF = "spark.storeboard.asOf"
AS_OF_ENV = "STOREBOARD_AS_OF"
WAREHOUSE_CONF = "spark.storeboard.warehouse"


def build_session(master: str = "local[*]", app: str = "storeboard", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    The number of shuffle partitions stays Spark's or the submitter's unless it is given."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The reporting date: the argument, else the session setting, else the
    environment, else today's UTC date.  Resolved once, so every widget of a run
    shares one date."""
    value = as_of
    if value is None:
        value = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_ENV) or None
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, checkpoints and staging.

    Taken from ``spark.storeboard.warehouse``, else from the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session with neither setting
    gets a fresh private folder; a cluster session must name a shared one.
    """
    conf = spark.conf
    root = conf.get(WAREHOUSE_CONF, None)
    if not root:
        ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if ckpt:
            root = ckpt.rstrip("/") + "/storeboard"
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or spark.storeboard.warehouse to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="storeboard-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    conf.set(WAREHOUSE_CONF, root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root, for one run's output."""
    return f"{work_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"
