"""Questions about authors and stories, on invented rows with known answers."""

import pytest
from pyspark.sql import functions as F

from quillstat.operators.text import body_lines, story_measures, word_stats
from quillstat.plans import crawl, insights
from quillstat.sources.tables import WORK_TEXT_COLUMNS, read_table


def test_career_curve_of_two_authors(spark, tmp_path):
    rows = [("a", 1, "01 Jan 2020", 10), ("a", 2, "02 Jan 2020", 30), ("b", 3, "01 Jan 2020", 5), ("b", 5, "05 Jan 2020", 20),
            ("b", 4, "05 Jan 2020", 5), ("b", 4, "05 Jan 2020", 5), ("once", 6, "01 Jan 2020", 9), ("unread", 7, "01 Jan 2020", 0),
            ("unread", 8, "01 Jan 2020", 0), ("a", 9, "some day", 999)]
    works = spark.createDataFrame(rows, "author string, work_id long, date_updated string, num_hits string")
    works.select(*[F.col(c) if c in works.columns else F.lit("1").alias(c) for c in WORK_TEXT_COLUMNS]).write.parquet(
        str(tmp_path / "works.parquet"))
    got = insights.author_career_curve(spark, str(tmp_path)).orderBy("story_no").collect()
    assert [tuple(r) for r in got] == [(1, 2, 7.5, 0.5), (2, 2, 17.5, 1.0), (3, 1, 20.0, 2.0)]


def test_measures_of_one_story_equal_those_of_a_corpus_of_one(spark):
    df = spark.createDataFrame([(1, "one  two\r\nthree\n\n a b c")], "work_id long, body string")
    got, want = df.select(*story_measures("body")).first(), word_stats(body_lines(df)).first()
    assert got.asDict() == {k: v for k, v in want.asDict().items() if k != "min_words_line"}


def test_growth_structure_and_curves_keep_their_laws(spark, small_dir):
    growth = insights.author_hits_growth(spark, small_dir).collect()
    assert growth and all(r.gained_hits >= 0 and r.growth == pytest.approx(r.gained_hits / r.old_hits) for r in growth if r.old_hits)
    structure = insights.story_structure_popularity(spark, small_dir).collect()
    assert len(structure) == 5 and len({r.n_stories for r in structure}) == 1 and all(-1 <= r.r <= 1 for r in structure)
    smooths = insights.hits_engagement_smooths(spark, small_dir).groupBy("x_column", "scale").count().collect()
    assert {tuple(r) for r in smooths} == {("bookmarks", "raw", 101), ("kudos", "log", 101), ("bookmarks", "log", 101)}
    density = insights.log_popularity_density(spark, small_dir).collect()
    assert len(density) == 4 * 512 and len({r.x for r in density}) == 512
    step = (max(r.x for r in density) - min(r.x for r in density)) / 511
    assert 0.6 < sum(r.density for r in density if r.statistic == "avg_log") * step < 1.01


def test_growth_reads_only_what_decides_on_a_works_author(spark, small_dir, capsys):
    insights.author_hits_growth(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "title:string" in plan and "rating:string" not in plan


def test_levels_of_todays_authors_fit_the_grids(spark, small_dir):
    levels = insights.whatif_levels(spark, small_dir).collect()
    assert {f.name for f in read_table(spark, small_dir, "scenario_levels").schema} == {"grid", "feature", "position", "level"}
    for grid in ("narrow", "wide"):
        for feature in {r.feature for r in levels}:
            own = [r.level for r in sorted(levels, key=lambda r: r.position) if (r.grid, r.feature) == (grid, feature)]
            assert own == sorted(set(own) if grid == "narrow" else own) and 1 <= len(own) <= 5
            assert grid == "narrow" or len(own) == 5


def test_forecast_parses_the_listing_pages_once(spark, small_dir, monkeypatch):
    parse, calls = crawl.parse_listing_pages, []
    monkeypatch.setattr(crawl, "parse_listing_pages", lambda pages: calls.append(1) or parse(pages))
    known = {r.work_id for r in read_table(spark, small_dir, "works").collect()}
    cards = {r.work_id for r in crawl.crawled_works(spark, small_dir).collect()}
    calls.clear()
    found = [r.work_id for r in insights.new_work_forecast(spark, small_dir).collect()]
    assert sorted(found) == sorted(cards - known) and len(calls) == 1
