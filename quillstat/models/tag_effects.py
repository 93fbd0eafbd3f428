"""What each tag adds to a work's hits, its length and its other tags held equal.

A ridge regression with one unknown per tag. There may be millions of tags, so the unknowns are
a table and Spark multiplies it with the works, by conjugate gradients: each step adds up the
tags of every work, then the works of every tag. The most common tags overlap most and would
need most steps; for them, the base and the length the equations are solved exactly, from counts
of works that share two of them. With no other tags, the first step gives the result.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.session import checkpoint_root

COMMON = 3000        # tags solved exactly: a matrix of this size lies on the Spark driver
TOLERANCE = 1e-10    # of the first residual
MOST_STEPS = 1000


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that Spark knows its size in joins."""
    path = f"{checkpoint_root(df.sparkSession)}/effects-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _common_matrix(tagged: DataFrame, works: DataFrame, common: DataFrame, size: int) -> np.ndarray:
    """Sums of products of base, length and common tags over all works, penalties added."""
    total = works.agg(F.count("x"), F.sum("x"), F.sum(F.col("x") * F.col("x"))).first()
    a = np.zeros((size + 2, size + 2))
    a[0, 0], a[0, 1], a[1, 1] = total
    held = tagged.join(common, "id").select("work_id", "place")
    for r in held.join(works, "work_id").groupBy("place").agg(F.count("x").alias("n"), F.sum("x").alias("x")).collect():
        a[0, r.place], a[1, r.place] = r.n, r.x
    places = held.groupBy("work_id").agg(F.collect_list("place").alias("all"))  # the tags of one work
    pairs = (places.select("all", F.explode("all").alias("i")).select("i", F.explode("all").alias("j"))
             .where("i <= j").groupBy("i", "j").count().toPandas())
    a[pairs["i"], pairs["j"]] = pairs["count"]
    a = np.triu(a) + np.triu(a, 1).T
    return a + np.diag([0.0] + [1.0] * (size + 1))


def fit_tag_effects(works: DataFrame, tags: DataFrame, common: int = COMMON) -> DataFrame:
    """Factor by which each tag multiplies hits.

    ``works`` holds one row per work: work_id, hits (above 0) and word_count. ``tags`` holds
    distinct rows of work_id, kind and tag; works without tags count too. The logarithm of hits
    is a base plus a multiple of log10(1 + word_count) plus the effects of the tags. They minimise
    the squared errors plus the squares of all but the base. Two rows with an empty tag give the
    factors of ``base`` and ``length``. No works give no rows.
    """
    spark = works.sparkSession
    works = _stored(works.select("work_id", F.log10(F.col("word_count") + 1.0).alias("x"), F.log10("hits").alias("y")))
    n = works.count()
    if not n:
        return spark.createDataFrame([], "kind string, tag string, n_works long, factor double")
    tags = _stored(tags.join(works.select("work_id"), "work_id"))
    names = _stored(tags.groupBy("kind", "tag").agg(F.count(F.lit(1)).alias("n_works"))
                    .select(F.monotonically_increasing_id().alias("id"), "*"))
    tagged = _stored(tags.join(names, ["kind", "tag"]).select("work_id", "id"))
    top = [r.id for r in names.orderBy(F.desc("n_works"), "kind", "tag").limit(common).select("id").collect()]
    places = spark.createDataFrame([(t, k + 2) for k, t in enumerate(top)], "id long, place int")
    inverse = np.linalg.inv(_common_matrix(tagged, works, places, len(top)))

    def per_tag(values: DataFrame) -> DataFrame:
        """Sum of the works' ``u`` for each tag."""
        return tagged.join(values, "work_id").groupBy("id").agg(F.sum("u").alias("u"))

    def eased(state: DataFrame, ends: np.ndarray):
        """The step that the residuals call for (of base and length; of common tags), and its gain."""
        left = np.zeros(len(top) + 2)
        left[:2] = ends
        for r in state.where("place is not null").select("place", "left").collect():
            left[r.place] = r.left
        step = inverse @ left
        rest = state.where("place is null").agg(F.sum(F.col("left") * F.col("left") / (F.col("n_works") + 1))).first()[0]
        steps = spark.createDataFrame([(k + 2, float(s)) for k, s in enumerate(step[2:])], "place int, step double")
        return step[:2], steps, left @ step + (rest or 0.0)

    def with_step(state: DataFrame, steps: DataFrame) -> DataFrame:
        return state.join(F.broadcast(steps), "place", "left").withColumn(  # at most ``common`` rows
            "step", F.coalesce("step", F.col("left") / (F.col("n_works") + 1)))

    # effect: found so far; left: residual of the tag's equation; way: direction of the next step
    ends_of = [F.sum("u"), F.sum(F.col("u") * F.col("x"))]
    first = works.withColumn("u", F.col("y"))
    state = _stored(names.select("id", "n_works").join(places, "id", "left").join(per_tag(first), "id").select(
        "id", "n_works", "place", F.lit(0.0).alias("effect"), F.col("u").alias("left")))
    ends, ends_left = np.zeros(2), np.array(first.agg(*ends_of).first(), float)
    ends_way, steps, gain = eased(state, ends_left)
    state = _stored(with_step(state, steps).select("id", "n_works", "place", "effect", "left", F.col("step").alias("way")))
    enough = gain * TOLERANCE**2
    for _ in range(MOST_STEPS):
        if gain <= enough:
            break
        sums = tagged.join(state.select("id", "way"), "id").groupBy("work_id").agg(F.sum("way").alias("s"))
        moved = _stored(works.join(sums, "work_id", "left").select(
            "work_id", "x", (float(ends_way[0]) + float(ends_way[1]) * F.col("x") + F.coalesce("s", F.lit(0.0))).alias("u")))
        ends_u = np.array(moved.agg(*ends_of).first(), float) + [0.0, ends_way[1]]
        state = _stored(state.join(per_tag(moved), "id").withColumn("u", F.col("u") + F.col("way")))
        bend = (state.agg(F.sum(F.col("u") * F.col("way"))).first()[0] or 0.0) + ends_u @ ends_way
        size = float(gain / bend)
        ends, ends_left = ends + size * ends_way, ends_left - size * ends_u
        state = state.select("id", "n_works", "place", (F.col("effect") + size * F.col("way")).alias("effect"),
                             (F.col("left") - size * F.col("u")).alias("left"), "way")
        ends_step, steps, new = eased(state, ends_left)
        turn, gain = float(new / gain), new
        ends_way = ends_step + turn * ends_way
        state = _stored(with_step(state, steps).select(
            "id", "n_works", "place", "effect", "left", (F.col("step") + turn * F.col("way")).alias("way")))
    both = spark.createDataFrame([("base", "", n, float(10**ends[0])), ("length", "", n, float(10**ends[1]))],
                                 "kind string, tag string, n_works long, factor double")
    return names.join(state.select("id", "effect"), "id").select(
        "kind", "tag", "n_works", F.pow(F.lit(10.0), "effect").alias("factor")).union(both)


def expected_hits(works: DataFrame, tags: DataFrame, factors: DataFrame) -> DataFrame:
    """``works`` (one row per work_id, with word_count) plus the hits their length and tags suggest.

    Tags without a factor change nothing; without any factors the result is null.
    """
    ends = {r.kind: r.factor for r in factors.where("tag = '' and kind in ('base', 'length')").collect()}
    base, length = (F.lit(ends.get(k)).cast("double") for k in ("base", "length"))
    effects = tags.join(factors, ["kind", "tag"]).groupBy("work_id").agg(F.sum(F.log10("factor")).alias("_effect"))
    suggested = F.log10(base) + F.log10(length) * F.log10(F.col("word_count") + 1.0) + F.coalesce("_effect", F.lit(0.0))
    return works.join(effects, "work_id", "left").withColumn(
        "expected_hits", F.pow(F.lit(10.0), suggested)).drop("_effect")
