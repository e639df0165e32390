"""Results that are replaced as a whole while others read them.

A result's folder holds one folder for each time that it was written. A version counts once Spark has marked it as complete, and the
newest of these is the current one. So a reader sees the result before a write or the one after it, never a part, and a run that
dies leaves the result as it was. A run removes versions that it wrote itself and has replaced since; those of other runs stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_PREFIX = "version="

#: The versions that this process wrote, by result, oldest first.
_WRITTEN: dict[str, list[str]] = {}


def _open(spark: SparkSession, path: str) -> tuple:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions, complete or not, oldest first."""
    files, hpath = _open(spark, path)
    names = [x.getPath().getName() for x in files.listStatus(hpath)] if files.exists(hpath) else []
    return sorted(x for x in names if x.startswith(_PREFIX))


def new_version(spark: SparkSession, path: str) -> str:
    """A folder to write the next version of the result at ``path`` to."""
    last = _versions(spark, path)[-1:]
    number = int(last[0][len(_PREFIX):].split("-")[0]) + 1 if last else 0
    version = f"{path.rstrip('/')}/{_PREFIX}{number:010d}-{uuid.uuid4().hex[:8]}"
    _WRITTEN.setdefault(path.rstrip("/"), []).append(version)
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """The newest complete version of the result at ``path``; a folder without versions is a result itself."""
    versions = _versions(spark, path)
    for name in reversed(versions):
        files, marker = _open(spark, f"{path.rstrip('/')}/{name}/_SUCCESS")
        if files.exists(marker):
            return f"{path.rstrip('/')}/{name}"
    if versions:
        raise FileNotFoundError(f"{path} has no complete version yet")
    return path


def drop_replaced(spark: SparkSession, path: str) -> None:
    """Remove what this process wrote to ``path`` before its last two versions; a reader may still be at the last but one."""
    written = _WRITTEN.get(path.rstrip("/"), [])
    while len(written) > 2:
        files, old = _open(spark, written.pop(0))
        files.delete(old, True)
