"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session configured the way the reports expect.

    Adaptive execution re-plans joins and shuffles at run time: it coalesces
    small partitions, turns a join into a broadcast only after measuring the
    real size of a side, and splits skewed partitions of a sort-merge join.
    Time stamps are interpreted in UTC. Under ``spark-submit`` pass
    ``master=None`` so the submit command's master is used. Extra settings
    are given with ``__`` for dots, e.g. ``spark__driver__memory="8g"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors where jobs keep written tables.

    This is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). When neither is set and Spark runs in local mode, a
    fresh folder is created and registered as the checkpoint directory; on a
    cluster an unset folder is an error, since a machine-local folder would
    not be visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for the outputs of ``job`` run over the data at ``source``.

    Reruns of the same job over the same input reuse the folder, so writes
    replace earlier copies instead of piling up; different inputs never share
    one.
    """
    full = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(full.encode()).hexdigest()[:10]
    base = full.rsplit("/", 1)[-1] or "data"
    return f"{shared_dir(spark)}/ledgerlens/{job}/{base}-{tag}"


def range_tag(start, end) -> str:
    """A folder name for results over ``[start, end)``, so that other date ranges don't replace them."""
    return re.sub(r"[^0-9A-Za-z]+", "-", f"{start}_{end}")
