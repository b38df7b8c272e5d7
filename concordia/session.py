"""Work folders and file-system helpers that go through Spark's Hadoop FileSystem.

Intermediate tables, stage outputs and streaming state live under the shared
folder the session names in ``spark.checkpoint.dir``, so that every executor
of a cluster sees them. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data.

    Read from ``spark.checkpoint.dir``, or from the SparkContext's checkpoint
    folder when only that was set; raises if neither is set.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
    )


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under :func:`work_dir` for one run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` but hidden ones (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hpath))
    return sorted(name for name in names if not name.startswith("."))


def file_states(spark: SparkSession, uris: list[str]) -> list[str]:
    """Each file's URI with its size and time of change, in order; every folder is listed once."""
    jvm = spark.sparkContext._jvm
    by_folder: dict[str, dict[str, str]] = {}
    for uri in uris:
        folder, _, name = uri.rpartition("/")
        by_folder.setdefault(folder, {})[unquote(name)] = uri
    states = []
    for folder, wanted in by_folder.items():
        hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder + "/"))
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(hpath):
            uri = wanted.get(status.getPath().getName())
            if uri is not None:
                states.append(f"{uri} {status.getLen()} {status.getModificationTime()}")
    return sorted(states)


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and, if it was relative, the working folder."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Moves ``source`` to ``target`` in one file-system rename; fails if ``target`` exists."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Creates a small marker file holding ``text``; fails if it exists, unless ``replace``.

    The text is written under another name first and then renamed, so a marker
    is never seen empty or cut short.
    """
    folder, _, name = path.rpartition("/")
    pending = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    fs, hpath = _fs_and_path(spark, pending)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if replace and path_exists(spark, path):
        fs.delete(_fs_and_path(spark, path)[1], False)
    rename(spark, pending, path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
