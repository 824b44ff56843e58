"""Snapshots of a table that a job reads and rewrites (the member history).

Spark cannot overwrite the folder it is reading.  Each merge therefore
writes a complete new snapshot ``<table>/snapshot=<n>``; Spark's commit
leaves a ``_SUCCESS`` marker, and readers take the highest snapshot that
has one.  A merge that dies half way leaves an incomplete folder that no
reader sees, and the next run writes the following number.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _numbers(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    fs, p, jvm = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _SNAPSHOT.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return out


def latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest complete snapshot, or None when there is none."""
    done = [n for n, ok in _numbers(spark, table_path) if ok]
    return f"{table_path.rstrip('/')}/snapshot={max(done)}" if done else None


def next_snapshot(spark: SparkSession, table_path: str) -> str:
    """Path for a new snapshot, numbered after every existing one."""
    nums = [n for n, _ in _numbers(spark, table_path)]
    return f"{table_path.rstrip('/')}/snapshot={max(nums, default=-1) + 1}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a snapshot that the caller wrote itself and has replaced by a newer one."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def files_mark(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of all files below ``paths``; it changes when a file does."""
    seen = []
    for path in paths:
        fs, p, _ = _fs(spark, path)
        if not fs.exists(p):
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode("utf-8")).hexdigest()[:16]


def mark_done(spark: SparkSession, path: str, note: str) -> None:
    """Record a finished step as a small marker file at ``path``."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(note.encode("utf-8")))
    out.close()
