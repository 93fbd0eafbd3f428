"""Scalar column functions: typing crawl text, calendar parts, ratios and tags."""

from quillstat.functions.columns import (
    calendar_week,
    chapter_count,
    combine_tags,
    count_problem,
    count_value,
    flatten_tags,
    iso_or_date_text,
    log_metric,
    parse_date_text,
    parse_iso_date,
    ratio,
    split_list,
    work_id_from_href,
    work_url,
)

__all__ = [
    "calendar_week",
    "chapter_count",
    "combine_tags",
    "count_problem",
    "count_value",
    "flatten_tags",
    "iso_or_date_text",
    "log_metric",
    "parse_date_text",
    "parse_iso_date",
    "ratio",
    "split_list",
    "work_id_from_href",
    "work_url",
]
