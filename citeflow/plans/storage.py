"""Small file-system steps for tables that are written in committed pieces.

They go through Hadoop's ``FileSystem`` of the running session, so the same
code works on a local disk, HDFS or an object store. Every attempt at a
piece of output writes a folder with a unique name, and the piece becomes
visible only when the attempt's commit file exists; the commit file is
written last and by rename. A job stopped midway leaves an uncommitted
folder that readers ignore, a retry writes a new one, and committed output
is never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Create ``path`` holding ``payload``: a uniquely named temporary file, then a rename.

    Fails if ``path`` already exists.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created earlier in the same run.

    Only for scratch tables a job wrote itself (iterative rounds); never
    for paths passed in by a caller.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def attempt_name(key: str) -> str:
    """A fresh folder or file name for one attempt at piece ``key``."""
    return f"{key}-{uuid.uuid4().hex}"


def commit(spark: SparkSession, log_dir: str, key: str, payload: dict) -> None:
    """Record that piece ``key`` is complete, as described by ``payload``."""
    write_json(spark, f"{log_dir}/{attempt_name(key)}.json", dict(payload, key=key))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(lines))


def _commit_files(spark: SparkSession, log_dir: str) -> dict[str, str]:
    """The commit file of each piece under ``log_dir``, in key order.

    A piece committed by two attempts (a retry after a commit whose success
    went unrecorded) keeps the attempt whose file name sorts first; both hold
    the same rows.
    """
    chosen: dict[str, str] = {}
    for name in list_names(spark, log_dir):
        if name.endswith(".json"):
            chosen.setdefault(name.rpartition("-")[0], f"{log_dir}/{name}")
    return dict(sorted(chosen.items()))


def committed(spark: SparkSession, log_dir: str) -> list[dict]:
    """One commit record per piece under ``log_dir``, in key order."""
    return [read_json(spark, path) for path in _commit_files(spark, log_dir).values()]


def last_committed(spark: SparkSession, log_dir: str, before: str | None = None) -> dict | None:
    """The record with the greatest key (below ``before`` if given), read without the others."""
    files = [path for key, path in _commit_files(spark, log_dir).items() if before is None or key < before]
    return read_json(spark, files[-1]) if files else None
