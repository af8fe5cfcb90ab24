"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(master: str | None = None, app_name: str = "eventflow", **conf: str) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect (UTC session time zone, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, which on a
    cluster must be on shared storage. It is read from the session; callers that run
    without one on a cluster fail; a local session without one gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; set it to a shared folder")
        # A local session has one machine, so a private folder is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="eventflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs and streaming queries started inside; a query keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Rows that one task of :func:`small_tasks` sorts or groups at a time, about.
TASK_ROWS = 1_000_000


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Keep the memory of a task the same however many ``rows`` the jobs that run inside have.

    Stored rows of few bytes take many times that in memory, so splits and merged partitions are kept
    below the usual sizes, and the number of partitions follows the rows.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.files.maxPartitionBytes": "8m",
                          "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}):
        yield


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``eventflow`` importable in Python workers, once per SparkContext.

    Jobs with Arrow-batched Python steps call this. The package is zipped in memory,
    written below the checkpoint root through the Hadoop file system (so it works for
    shared stores as well as local folders) and added with ``addPyFile``, which copies
    it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    archive = fresh_dir(spark, "pyfiles") + "/eventflow.zip"
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(archive)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(archive)
    _SHIPPED.add(key)
