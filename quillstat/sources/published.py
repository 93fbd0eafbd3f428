"""Tables that change all at once: written as new versions, then published by one small file.

A folder holds versions of one or more tables and, under ``_published``, numbered manifests. A
manifest names the parts that make up each table. A writer first writes new parts beside the old
ones and then adds the next manifest in a single rename, so readers see either all tables as
they were or all as they are now, also when a job dies half-way. Parts are never changed, so
results that were read before stay readable. One job at a time may publish to a folder.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def published(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The parts of each table in the latest manifest; empty if nothing was published."""
    return _latest(spark, folder)[1]


def _latest(spark: SparkSession, folder: str) -> tuple[int, dict[str, list[str]]]:
    files, at = _files(spark, f"{folder}/_published")
    names = [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []
    numbers = [int(name) for name in names if name.isdigit()]
    if not numbers:
        return 0, {}
    stream = files.open(_files(spark, f"{folder}/_published/{max(numbers):012d}")[1])
    try:
        return max(numbers), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The current rows of a table; None if it was never published."""
    parts = published(spark, folder).get(name)
    return spark.read.parquet(*parts) if parts else None


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
            added: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Replace ``tables``, add rows to the tables of ``added``, and publish all of it at once.

    Other tables of the folder stay as they are. Returned are the given tables, read back.
    """
    number, parts = _latest(spark, folder)
    version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    for name, rows in [*tables.items(), *(added or {}).items()]:
        part = f"{folder}/{name}/version={version}"
        rows.write.parquet(part)
        if name in tables or name not in parts:
            parts[name] = [part]
        elif not spark.read.parquet(part).isEmpty():
            parts[name] = [*parts[name], part]
    files, draft = _files(spark, f"{folder}/_published/.{version}")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(parts).encode()))
    stream.close()
    final = _files(spark, f"{folder}/_published/{number + 1:012d}")[1]
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another job published to {folder} at the same time")
    return {name: spark.read.parquet(*parts[name]) for name in [*tables, *(added or {})]}

