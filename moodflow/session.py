"""Session helpers: a sensible local session and the shared work folder.

Jobs that write intermediate tables (to cut lineage, to make restarts cheap, or
because writing the table is the point of the job) put them under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder is shared
storage; the helpers only invent a folder when the setting is missing, which is
the case for local sessions and tests.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "moodflow") -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a fresh folder is created and registered, which only
    happens for local sessions.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="moodflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_dir(spark), "moodflow", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for a one-off table."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def input_state(df: DataFrame) -> str:
    """The names, sizes and times of the files behind ``df``; new data gives a new value."""
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        out.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(out)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` does (once per application)."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="moodflow-package-"), "moodflow"), "zip",
                                  root_dir=os.path.dirname(package), base_dir="moodflow")
    # Spark copies the file from here to every executor.
    spark.sparkContext.addPyFile(os.path.realpath(archive))
    _SHIPPED.add(app)


def at_once(spark: SparkSession, jobs: Sequence[Callable[[], Result]]) -> list[Result]:
    """The results of ``jobs``, whose Spark jobs run at the same time: short ones leave most of a cluster idle."""
    ship_package(spark)
    checkpoint_dir(spark)
    with ThreadPoolExecutor(max(1, len(jobs))) as threads:
        # Each thread has its own copy of the local properties, such as the job group.
        started = [threads.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in started]


def stable_key(*values: object) -> str:
    """A short stable key for naming restartable run folders."""
    import hashlib

    text = "|".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
