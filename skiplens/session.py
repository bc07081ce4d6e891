"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: adaptive execution re-plans joins and
# shuffles at run time (it broadcasts a join side only when its measured size is
# under the threshold, and splits skewed partitions such as a hot track's plays),
# and UTC keeps dates stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.skiplens.outputDir"


def build_session(master: str | None = None, app_name: str = "skiplens", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's settings; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session
    without the setting gets a fresh folder of its own, which is then also set
    as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="skiplens-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Later actions read the saved rows instead of recomputing the plan, and a
    lost executor costs a re-read, not a recomputation from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write wide rows to a new Parquet folder below the shared folder and read them back.

    :func:`materialize` keeps rows as they are in memory. Feature arrays, which repeat a few
    values, take a small part of that in Parquet, but come back in no set order.
    """
    path = os.path.join(shared_dir(df.sparkSession), "skiplens", "rows", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def output_dir(spark: SparkSession, path: str | None = None) -> str | None:
    """Where a job writes its tables: the argument, else ``spark.skiplens.outputDir``.

    ``None`` means the job only returns its result and writes nothing.
    """
    return path or spark.conf.get(OUTPUT_DIR_CONF, None)


def job_dir(spark: SparkSession, name: str, path: str | None = None) -> str:
    """A folder for a job's own files (models, journals, stream checkpoints).

    Under the output folder when one is set, else under the shared folder.
    """
    root = output_dir(spark, path) or os.path.join(shared_dir(spark), "skiplens")
    return os.path.join(root, name)
