"""Column expressions shared by every job.

All are native Spark expressions, so they stay inside whole-stage codegen and
never leave the JVM.

Crawl text rules:

* **count text** is digits with optional thousands commas (``12,345``); its
  value is the digits with commas removed, and empty or null text means 0.
* **date text** is ``dd Mon yyyy`` or ``d Month yyyy`` with English month
  names; anything else (``31 Feb 2023``, empty, null) is no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of date text: short and full English month names.
DATE_TEXT_PATTERNS = ("d MMM yyyy", "d MMMM yyyy")
ISO_DATE_PATTERN = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_value(c) -> Column:
    """Value of count text as a bigint: commas dropped; empty or null is 0.

    Text holding anything but digits and commas has no value (null).
    """
    c = _col(c)
    digits = F.regexp_replace(c, ",", "")
    return (
        F.when(c.isNull() | (c == ""), F.lit(0).cast("bigint"))
        .when(c.rlike(r"^[0-9,]+\z"), digits.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def count_problem(c) -> Column:
    """True when non-empty count text holds anything but digits and commas."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(r"^[0-9,]*\z")


def chapter_count(c) -> Column:
    """Chapters posted: the count text before ``/`` (``3/10`` and ``3/?`` give 3)."""
    return count_value(F.trim(F.substring_index(_col(c), "/", 1)))


def parse_date_text(c) -> Column:
    """Date text to a date; null when it does not parse (``31 Feb 2023`` included)."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, p) for p in DATE_TEXT_PATTERNS])


def parse_iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` date, null otherwise."""
    return F.try_to_date(_col(c), ISO_DATE_PATTERN)


def iso_or_date_text(c) -> Column:
    """An ISO date, or else date text; null if neither parses."""
    return F.coalesce(parse_iso_date(c), parse_date_text(c))


def calendar_week(d) -> Column:
    """7-day week of the year: 1 January starts week 1, 31 December is week 53.

    This is not the ISO week (``weekofyear`` puts 2023-01-01 in week 52).
    """
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("int")


def ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def log_metric(c, base: str = "10") -> Column:
    """Base-10 (``'10'``) or natural (``'e'``) log; null for values <= 0."""
    c = _col(c).cast("double")
    logged = F.log10(c) if base == "10" else F.ln(c)
    return F.when(c > 0, logged)


def split_list(c, sep: str = ", ") -> Column:
    """Literal split of a joined list; empty string or null gives an empty array.

    Pieces are not trimmed, so a tag that itself holds the separator becomes
    several pieces.
    """
    c = _col(c)
    pieces = F.split(c, _regex_literal(sep), -1)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(pieces)


def _regex_literal(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def flatten_tags(c, sep: str = ", ") -> Column:
    """Join a tag array for CSV export (lossy if a tag holds the separator)."""
    return F.array_join(_col(c), sep)


def combine_tags(*cols, sep: str = ",") -> Column:
    """Join values with ``sep``; null if any part is null (unlike ``concat_ws``)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def work_id_from_href(c) -> Column:
    """Work number from a ``/works/<id>`` link, null if the link has none."""
    digits = F.regexp_extract(_col(c), r"/works/([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def work_url(base, work_id) -> Column:
    """Address of a work's full-text page."""
    return F.concat(
        _col(base), F.lit("/works/"), _col(work_id).cast("string"),
        F.lit("?view_adult=true&show_comments=true&view_full_work=true"))
