"""Shared steps of the end-to-end jobs: reading inputs and saving produced tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from quillstat.session import table_path
from quillstat.sources.published import publish, read_published
from quillstat.sources.tables import read_table, typed_works


def works_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "works")


def works_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_works(works_raw(spark, tables_dir))


def new_version(spark: SparkSession, name: str) -> str:
    """An unused folder for a new version of the produced table or model ``name``."""
    return f"{table_path(spark, name)}/version={time.time_ns()}-{uuid.uuid4().hex[:8]}"


def save_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the current version of the produced table ``name`` and return it read back.

    Reading back cuts the lineage. Earlier versions stay, so results that were handed out
    before remain readable; :func:`produced_table` reads the current one.
    """
    return publish(spark, table_path(spark, name), {name: df})[name]


def produced_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The current version of a produced table, None if there is none."""
    return read_published(spark, table_path(spark, name), name)
