"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object
stores), through the session's Hadoop configuration."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def new_load(path: str) -> str:
    """An unused folder below ``path``, named so that later ones sort last.  Loads never
    overwrite one another, so a result opened earlier stays readable."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path}/load-{now}-{uuid.uuid4().hex[:8]}"


def latest_load(spark: SparkSession, path: str, done: str = "_SUCCESS") -> str | None:
    """The newest folder made by ``new_load`` that holds the file ``done``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True)
    return next((f"{path}/{n}" for n in names if n.startswith("load-") and exists(spark, f"{path}/{n}/{done}")), None)


def code_version() -> str:
    """A digest of this library's own source, so tables derived by one version of the
    code are never reused by another."""
    root = Path(__file__).resolve().parents[1]
    digest = hashlib.sha256()
    for f in sorted(root.rglob("*")):
        if f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
            digest.update(f.relative_to(root).as_posix().encode())
            digest.update(f.read_bytes())
    return digest.hexdigest()[:12]


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short digest of the paths, sizes and modification times of the given inputs
    (files or folders, listed recursively) and of the library version, so derived
    tables are reused only while both are unchanged."""
    parts = [code_version()]
    for path in paths:
        p, fs = _fs(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (for example an
    unpublished version after a failed refresh).  Never call it on a path that came
    from a caller, a setting or the data."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def input_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Total size of the files under the given paths."""
    total = 0
    for path in paths:
        p, fs = _fs(spark, path)
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total
