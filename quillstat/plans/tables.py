"""Jobs that type, merge, rewrite and exchange the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators.works import latest_works as latest_versions
from quillstat.operators.works import merge_works_texts as join_texts
from quillstat.plans.common import save_table, works_raw
from quillstat.session import table_path
from quillstat.sources import tables as TB
from quillstat.sources.tables import WORK_TEXT_COLUMNS, read_table


def load_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed works rows with a ``problem`` flag.

    Rows without a problem are written as the typed works table, the others
    to a quarantine table.
    """
    typed = TB.load_works(works_raw(spark, tables_dir))
    out = save_table(spark, typed, "works_loaded")
    out.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite") \
        .parquet(table_path(spark, "works_typed"))
    out.where(F.col("problem").isNotNull()).write.mode("overwrite") \
        .parquet(table_path(spark, "works_quarantine"))
    return out


def latest_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per work: its latest crawled version."""
    return latest_versions(works_raw(spark, tables_dir))


def load_work_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tag strings as tag arrays."""
    return TB.load_work_tags(read_table(spark, tables_dir, "work_tags"))


def load_work_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed work texts, written as a table."""
    return save_table(spark, TB.load_work_texts(read_table(spark, tables_dir, "work_texts")),
                      "work_texts_typed")


def merge_works_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored text joined to the stored metadata rows of its work; written."""
    joined = join_texts(works_raw(spark, tables_dir), read_table(spark, tables_dir, "work_texts"))
    return save_table(spark, joined, "works_texts")


def compact_tables(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """Rewrite the works table (every part file) as at most ``files`` files, by default as its size needs."""
    src = os.path.join(tables_dir, "works.parquet")
    return TB.compact(spark, src, table_path(spark, "works_compacted"), files or TB.files_for(spark, src))


def csv_round_trip_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the work texts to headered CSV and read them back unchanged."""
    texts = read_table(spark, tables_dir, "work_texts")
    path = table_path(spark, "work_texts_csv")
    TB.write_table(texts, path, mode="overwrite", fmt="csv")
    return TB.read_back(spark, path, fmt="csv", schema=texts.schema)


def drop_first_row(spark: SparkSession, tables_dir: str, order_col: str = "work_id",
                   n: int = 1) -> DataFrame:
    """All works rows except the first ``n`` in the given order."""
    from quillstat.operators.ranking import drop_leading
    return drop_leading(works_raw(spark, tables_dir), order_col, n, WORK_TEXT_COLUMNS)
