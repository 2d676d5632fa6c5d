"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "rafflecast",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` to the data, or leave Spark's setting as it is.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting. Only when neither is set, a folder under
    the session's warehouse directory (the cluster's configured table store)
    is used; never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            path = f"{warehouse}/_rafflecast_checkpoints"
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path


def shared_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder; ``unique`` adds a fresh run id."""
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    tail = list(parts)
    if unique:
        tail.append(uuid.uuid4().hex)
    return os.path.join(base, "rafflecast", *tail)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used for small, reused intermediates (curves, pools, models) so that a
    lost executor does not force recomputation from the raw facts.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, *parts: str) -> str:
    """Where a job writes when the caller names no folder: the same one in every application."""
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "_rafflecast_outputs", *parts])


_SHIPPED_CONF = "spark.rafflecast.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Executor-side steps (the model solves) run this package's code in Python
    workers. When it is not installed on the executors, a zip of it is written
    to the shared folder and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import io
    import zipfile

    from rafflecast.sources.storage import write_bytes

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = shared_path(spark, "packages", unique=True) + "/rafflecast.zip"
    write_bytes(spark, archive, buffer.getvalue())
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
