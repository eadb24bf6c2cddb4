"""Session settings and the shared work folder.

Every job that writes intermediate tables, stream checkpoints or sink output
puts them under one shared folder: the one the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder, so tests and laptops work without configuration while a
cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for every timestamp conversion, AQE for
# runtime re-planning (coalescing, broadcast conversion, skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "feedline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; pin the session zone so casts agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A
    local session without one gets a fresh private folder, registered as its
    checkpoint dir; a cluster session without one is an error, because any
    default would be a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs write checkpoints and "
            "intermediate tables to the cluster's shared folder")
    local = tempfile.mkdtemp(prefix="feedline-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder.

    Every run takes its own folder, so no run ever needs to delete another
    run's files.
    """
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, folders: int):
    """Tables written inside, partitioned into at most so many folders, are not sorted first.

    Each task keeps a file open in every folder instead of sorting all its rows by folder.
    """
    previous = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(folders))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, previous)


def _located(spark: SparkSession, path: str):
    """``path`` and the file system that it names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on whatever file system it names."""
    files, jpath = _located(spark, path)
    files.mkdirs(jpath)


def exists(spark: SparkSession, path: str) -> bool:
    files, jpath = _located(spark, path)
    return files.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, jpath = _located(spark, path)
    return files.exists(jpath) and files.getFileStatus(jpath).isDirectory()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what ``folder`` holds; none if it does not exist."""
    files, jpath = _located(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(jpath)] if files.exists(jpath) else []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made itself."""
    files, jpath = _located(spark, path)
    files.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text`` in one step; False, and nothing changed, if it exists."""
    files, jpath = _located(spark, path)
    if files.getUri().getScheme() == "file":  # Hadoop looks for a local file before it creates one, which takes two steps
        try:
            with open(jpath.toUri().getPath(), "x") as out:
                out.write(text)
        except FileExistsError:
            return False
        return True
    try:
        out = files.create(jpath, False)
    except Py4JJavaError:
        if files.exists(jpath):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    files, jpath = _located(spark, path)
    source = files.open(jpath)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()
