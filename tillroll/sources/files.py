"""File-system facts the jobs need, through Hadoop's file system API when the session has a
JVM gateway, and through the local file system otherwise (for example over Spark Connect)."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    except Exception:
        return None, None


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def status(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(modification time, length) of ``path``, or None when it cannot be read."""
    hpath, fs = _hadoop(spark, path)
    if fs is not None:
        st = fs.getFileStatus(hpath)
        return st.getModificationTime(), st.getLen()
    local = _local(path)
    if os.path.exists(local):
        st = os.stat(local)
        return int(st.st_mtime * 1000), st.st_size
    return None


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop(spark, path)
    if fs is not None:
        return bool(fs.getFileStatus(hpath).isDirectory())
    return os.path.isdir(_local(path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself earlier in the same run (staging output)."""
    hpath, fs = _hadoop(spark, path)
    if fs is not None:
        fs.delete(hpath, True)
    elif os.path.isdir(_local(path)):
        shutil.rmtree(_local(path))


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop(spark, path)
    if fs is not None:
        return bool(fs.exists(hpath))
    return os.path.exists(_local(path))


def children(spark: SparkSession, path: str) -> list[str]:
    """Paths directly under the folder ``path``; none if it does not exist."""
    if not exists(spark, path):
        return []
    hpath, fs = _hadoop(spark, path)
    if fs is not None:
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath))
    return sorted(os.path.join(_local(path), name) for name in os.listdir(_local(path)))


def move(spark: SparkSession, source: str, to: str) -> None:
    """Rename a file or folder, creating the folder that it goes to."""
    hpath, fs = _hadoop(spark, source)
    if fs is None:
        os.makedirs(os.path.dirname(_local(to)), exist_ok=True)
        os.rename(_local(source), _local(to))
        return
    target, _ = _hadoop(spark, to)
    fs.mkdirs(target.getParent())
    if not fs.rename(hpath, target):
        raise OSError(f"cannot rename {source} to {to}")


def touch(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    hpath, fs = _hadoop(spark, path)
    if fs is not None:
        fs.create(hpath, True).close()
    else:
        open(_local(path), "w").close()
