"""Stored catalogue tables: reading, typing, writing, compacting and CSV exchange.

The crawl stores every field as text, exactly as the extractor wrote it. These
functions read those tables and type them with native expressions (no Python
per row), so the Parquet scan still sees pushed filters and pruned columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quillstat.functions import (
    chapter_count,
    count_problem,
    count_value,
    iso_or_date_text,
    parse_date_text,
    split_list,
)

WORK_TEXT_COLUMNS = ["title", "author", "work_id", "date_updated", "rating", "pairing",
                     "warning", "complete", "language", "word_count", "num_chapters",
                     "num_comments", "num_kudos", "num_bookmarks", "num_hits"]
COUNT_COLUMNS = ["word_count", "num_chapters", "num_comments", "num_kudos",
                 "num_bookmarks", "num_hits"]
TAG_KINDS = ["warnings", "relationships", "characters", "freeforms"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def typed_columns():
    """Typed expressions for every stored works column, in table order."""
    cols = []
    for c in WORK_TEXT_COLUMNS:
        if c == "date_updated":
            cols.append(parse_date_text("date_updated").alias(c))
        elif c == "num_chapters":
            cols.append(chapter_count("num_chapters").alias(c))
        elif c in COUNT_COLUMNS:
            cols.append(count_value(c).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def typed_works(works: DataFrame) -> DataFrame:
    """Works rows with a real date and whole-number counts; repeats kept."""
    return works.select(*typed_columns())


def numeric_only(df: DataFrame) -> DataFrame:
    """The columns whose type is a number, in their order; names and values don't matter."""
    return df.select(*(F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, NumericType)))


def load_works(works: DataFrame) -> DataFrame:
    """Typed works with a ``problem`` column.

    ``problem`` is ``'date_updated'`` when stored date text is present but does
    not parse, ``'count'`` when a count text holds anything but digits and
    commas, else null.
    """
    bad_count = None
    for c in COUNT_COLUMNS:
        p = count_problem(c)
        bad_count = p if bad_count is None else (bad_count | p)
    problem = (
        F.when(F.col("date_updated").isNotNull()
               & parse_date_text("date_updated").isNull(), F.lit("date_updated"))
        .when(bad_count, F.lit("count"))
    )
    return works.select(*typed_columns(), problem.alias("problem"))


def load_work_tags(work_tags: DataFrame) -> DataFrame:
    """Stored joined tag strings as arrays, split literally on ``', '``."""
    return work_tags.select(
        "work_id", *[split_list(k).alias(k) for k in TAG_KINDS])


def load_work_texts(work_texts: DataFrame) -> DataFrame:
    """Typed work texts: tag array, non-null summary, real publish date, ``bad_date``."""
    publish = iso_or_date_text("publish_date")
    return work_texts.select(
        "work_id",
        split_list("tags").alias("tags"),
        F.coalesce(F.col("summary"), F.lit("")).alias("summary"),
        publish.alias("publish_date"),
        "body",
        publish.isNull().alias("bad_date"),
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                fmt: str = "parquet") -> None:
    """Table sink: ``mode`` is errorifexists, overwrite or append.

    CSV output carries a header and quotes every field that needs it, with
    quotes escaped by doubling so bodies with newlines survive.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet",
              schema=None) -> DataFrame:
    """Read a table written by :func:`write_table`.

    For CSV, an unquoted empty field is null and a quoted empty field is the
    empty string: the reader marks quoted empties, which are then mapped back.
    """
    reader = spark.read.format(fmt)
    if fmt != "csv":
        return reader.load(path)
    reader = reader.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields])


# Marks a quoted empty CSV field while reading; it cannot occur in text.
_EMPTY_MARK = "\u0000"


# CSV options that make a write/read round trip lossless: multi-line quoted
# fields, quotes escaped by doubling and no whitespace trimming. Nulls are
# written as nothing and empty strings as a quoted empty field, so the two
# stay apart when read back.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Stored size of a compacted file. The task that writes it reads its rows uncompressed, about four times as much.
FILE_BYTES = 64 << 20


def files_for(spark: SparkSession, src: str, fmt: str = "parquet") -> int:
    """Files that a stored table needs at about ``FILE_BYTES`` each, one at least."""
    parts = spark.read.format(fmt).load(src).select("_metadata.file_path", "_metadata.file_size").distinct()
    return max(1, -(-(parts.agg(F.sum("file_size")).first()[0] or 0) // FILE_BYTES))


def compact(spark: SparkSession, src: str, dst: str, files: int = 1,
            fmt: str = "parquet") -> DataFrame:
    """Rewrite every part file of folder ``src`` as at most ``files`` files in ``dst``.

    A bag union of all parts; rows and multiplicities are unchanged and the
    source is left as it is. The parts are read side by side; raise ``files`` with the
    size of the table, since each file is written by one task.
    """
    df = spark.read.format(fmt).load(src)
    df.repartition(max(1, files)).write.mode("overwrite").format(fmt).save(dst)
    return spark.read.format(fmt).load(dst)
