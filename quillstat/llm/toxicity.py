"""Toxicity by a chain of linear classifiers.

Each category has a logistic regression on telling words of a text and on the probabilities of
the categories before it. For training, those probabilities come from models that have not
seen the document (out-of-fold), so that later models learn how far to trust them. The same
predictions set each category's cutoff, where precision and recall balance best.

Models are fitted on at most about ``SAMPLE`` labelled documents, chosen by a hash of their
id; every document is scored. Edge cases: a null or empty text has no words and gets the
models' base rates. Null labels are left out. A category whose labels are all alike predicts
that label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.stored import settled, table

SAMPLE = 20_000
WORDS = 400  # telling words per category
CLEAR = 40.0  # least chi-squared statistic of a telling word
FOLDS = 3


def with_words(docs: DataFrame) -> DataFrame:
    """Replace the text by its set of words and runs of signs."""
    found = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))),
                                 F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))
    return docs.withColumn("words", F.array_distinct(found)).drop("text")


def telling_words(labelled: DataFrame, categories: list[str], many: int = WORDS) -> list[str]:
    """The words whose presence goes most with each category, by chi-squared statistic."""
    totals = labelled.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    words = settled(labelled.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n > 2"))
    chosen: dict[str, None] = {}
    for category, hits in zip(categories, totals[1:]):
        if hits and hits < totals[0]:
            share = hits / totals[0]
            surprise = (F.col(category) - share * F.col("n")) ** 2 / (
                share * (1 - share) * F.col("n") * (1 - F.col("n") / (totals[0] + 1)))
            for row in words.where(surprise > CLEAR).orderBy(F.desc(surprise), "word").select("word").limit(many).collect():
                chosen[row[0]] = None
    return list(chosen) or ["."]


def _predicted(model, rows: DataFrame, category: str) -> DataFrame:
    chance = vector_to_array("probability")
    return model.transform(rows).withColumn(
        f"p_{category}", F.when(F.size(chance) > 1, chance[1]).otherwise(F.lit(0.0))
    ).drop("rawPrediction", "probability", "prediction", "inputs")


def _inputs(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["features", *(f"p_{c}" for c in earlier)],
                           outputCol="inputs").transform(rows)


def _cutoff(rows: DataFrame, category: str) -> float:
    """Probability with the best balance of precision and recall, from 100 counts."""
    counts = {r["bin"]: r for r in rows.groupBy(F.floor(F.col(f"p_{category}") * 100).alias("bin")).agg(
        F.sum(category).alias("hits"), F.count("*").alias("all")).collect()}
    total, hits, found, best = sum(r["hits"] for r in counts.values()), 0, 0, (0.0, 0.5)
    for b in sorted(counts, reverse=True):
        hits, found = hits + counts[b]["hits"], found + counts[b]["all"]
        best = max(best, (2 * hits / (total + found), b / 100))
    return max(best[1], 0.01)


def fit_chain(labelled: DataFrame, categories: list[str]) -> list[tuple[str, object, float]]:
    """Fit one model per category, in order: category, model, cutoff.

    ``labelled`` holds ``doc_id``, ``features`` and a 0/1 column per category.
    """
    rows = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)))
    chain: list[tuple[str, object, float]] = []
    for category in categories:
        learner = LogisticRegression(featuresCol="inputs", labelCol=category, regParam=0.003,
                                     elasticNetParam=1.0, maxIter=40, standardization=False)
        inputs = _inputs(rows, [c for c, _, _ in chain])
        model = learner.fit(inputs)
        unseen = [_predicted(learner.fit(inputs.where(F.col("fold") != k)),
                             inputs.where(F.col("fold") == k), category) for k in range(FOLDS)]
        rows = settled(reduce(DataFrame.unionByName, unseen))
        chain.append((category, model, _cutoff(rows, category)))
    return chain


def scored(rows: DataFrame, chain: list[tuple[str, object, float]]) -> DataFrame:
    """Add ``p_<category>`` and ``is_<category>`` for each category of the chain."""
    done: list[str] = []
    for category, model, cutoff in chain:
        rows = _predicted(model, _inputs(rows, done), category).withColumn(
            f"is_{category}", F.col(f"p_{category}") >= cutoff)
        done.append(category)
    return rows.drop("features")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is of low quality, and then that it is toxic.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic`` (0 or 1); rows with a null are not
    used. Without any label of a document nothing can be learned: probabilities are null, and
    no document is called toxic.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where("quality is not null and toxic is not null").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    share = min(1.0, SAMPLE / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = settled(with_words(docs.join(chosen, "doc_id")))
    if sample.isEmpty():
        unknown = F.lit(None).cast("double")
        return docs.select("doc_id", unknown.alias("p_low_quality"), unknown.alias("p_toxic"), F.lit(False).alias("toxic"))
    categories = ["low_quality", "toxic"]
    counter = CountVectorizerModel.from_vocabulary(
        telling_words(sample, categories), inputCol="words", outputCol="features")
    counter.setBinary(True)
    chain = fit_chain(settled(counter.transform(sample).drop("words")), categories)
    found = scored(counter.transform(with_words(docs)).drop("words"), chain)
    return found.select("doc_id", "p_low_quality", F.col("p_toxic"), F.col("is_toxic").alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Low quality and toxicity of every document, learned from the labelled ones."""
    return judged(table(spark, folder, "documents"), table(spark, folder, "labels"))
