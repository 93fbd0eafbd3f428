"""All operators on empty tables, and all stages on documents with clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quillstat.llm import (
    encoding, filter_audit, jaccard, language, licences, main_text, mixing, neighbours, passages, quality,
    resampling, token_counts, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
#: Names that the stages use themselves.
CLASHING = ["cuts", "pass", "shard", "place", "n", "size", "taken", "drawn", "ids", "stratum", "kept", "block",
            "component", "id", "to", "words", "unit", "found", "first", "CUTS2", "row"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Stored tables: five invented documents and their labels, with clashing columns."""
    path = str(tmp_path_factory.mktemp("tables"))
    text = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, text, "en", "a", 5), (2, text, "en", "a", 5), (3, text + " more", None, None, None),
            (4, None, "en", "b", None), (5, "Quite another text of just these few words in all.", "fr", "b", 5)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("kept") for c in CLASHING})
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (5, None, None)], LABELS).write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_of_any_name(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = stage(spark, docs, folder)
    if name != "token ids":
        assert set(docs.columns) <= set(got.columns)
        assert {r[c] for r in got.collect() for c in CLASHING if c != "pass"} == {"kept"}
    assert got.count() > 0
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_on_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {1, 5} and all(len(r.ids) > 5 for r in rows)


def test_operators_on_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for empty in (
            passages.repeated_passages(docs), main_text.main_texts(pages), toxicity.judged(docs, labels),
            token_counts.counted(docs, encoding.default_model()), jaccard.near_duplicates(docs),
            quality.judged(docs, labels), neighbours.nearest(vectors, F.col("vec_id") == 0),
            encoding.encoded(docs, encoding.default_model()), licences.licence_notices(docs),
            mixing.mixed(mixing.document_sizes(docs), mixing.source_targets(mixing.document_sizes(docs))),
            filter_audit.audited(docs, labels), language.identified(docs, language.learned(docs)),
            resampling.resampled(docs, docs)):
        assert empty.count() == 0


def test_toxicity_without_labels(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = toxicity.judged(docs, spark.createDataFrame([], LABELS)).collect()
    assert len(got) == 5 and {(r.p_toxic, r.toxic) for r in got} == {(None, False)}
