"""Mix sources to target weights, as shards of randomly drawn blocks.

1. Each source gets a target in words: a share of all words by weight, at most ``REPEATS``
   times what it holds; what is over goes to the other sources by weight.
2. The documents of a source are dealt by hash into blocks of about ``BLOCK_WORDS`` words.
   A source's blocks are put in random order, and again for the second pass, and taken from
   the front until the target is met. Documents stay whole: the last one is taken if that
   comes nearer to the target than leaving it out.
3. The number of blocks each output shard gets of each source is drawn down a splitting
   tree: at every node the blocks go to the two halves of the shards by a multivariate
   hypergeometric draw, so the quotas are exact. A shard's path depends on nothing but the
   seed, so all shards are drawn side by side, and their blocks are disjoint.
4. Within a shard the documents are in random order.

Only one row per source reaches the driver. The same input and seed give the same mix.
Edge cases: a null text has no words; empty documents are never taken; null sources form one
source, the last. Without any words nothing is taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.llm.stored import settled, table

WEIGHTS = (5, 2, 1)  # by source in code point order, repeating
TOTAL = 1.5          # words of the mix per word of the input
REPEATS = 2          # passes over a source at most
BLOCK_WORDS = 200_000
SHARD_BLOCKS = 64
SEED = 17


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of every document."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).alias("size"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target per source: ``source``, ``source_no``, ``source_size``, ``target``.

    The targets are ``least(REPEATS * size, level * weight)`` for the level at which they
    add up to the total; sources in order of size per weight show which ones are full.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("room", REPEATS * F.col("source_size") / F.col("weight"))
        .withColumn("full", F.sum("source_size").over(by_room) - F.col("source_size"))
        .withColumn("rest", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("level", (TOTAL * F.sum("source_size").over(everything) - REPEATS * F.col("full")) / F.col("rest"))
        .withColumn("level", F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "source_no", "level"))).over(everything)["level"])
        .select("source", "source_no", "source_size", F.least(
            REPEATS * F.col("source_size").cast("double"),
            F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")))


def shard_quotas(blocks: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every source for one shard."""
    first, left = np.zeros_like(blocks), blocks.copy()
    low, high, total = 0, shards, int(blocks.sum())
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            left, middle * total // shards - low * total // shards)
        if shard < middle:
            left, high = draw, middle
        else:
            first, left, low = first + draw, left - draw, middle
    return first, left


def mixed(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix: ``doc_id``, ``pass`` (0 or 1), ``taken`` words, ``shard``, ``place`` in it.

    ``sizes`` and ``targets`` are what the functions above return, computed once.
    """
    spark = sizes.sparkSession
    count = F.ceil(F.col("source_size") / BLOCK_WORDS)
    dealt = sizes.where("size > 0").join(
        targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "target",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), count).alias("block"))
    passes = F.explode(F.array(*map(F.lit, range(REPEATS)))).alias("pass")
    in_order = Window.partitionBy("source_no").orderBy(
        "pass", F.xxhash64(F.lit(seed), "pass", "source_no", "block"), "block")
    blocks = settled(
        dealt.groupBy("source_no", "target", "block").agg(F.sum("size").alias("words"))
        .select("*", passes)
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .withColumn("number", F.row_number().over(in_order) - 1)
        .withColumn("take", F.least("words", F.round("target").cast("long") - F.col("before")))
        .where("take > 0").select("source_no", "pass", "block", "number", "take"))
    rows = blocks.groupBy("source_no").count().orderBy("source_no").collect()
    numbers, counts = [r[0] for r in rows], np.array([r[1] for r in rows], np.int64)
    shards = max(1, -(-int(counts.sum()) // SHARD_BLOCKS))

    def draw(batches):
        for batch in batches:
            for shard in batch["id"]:
                first, many = shard_quotas(counts, shards, shard, seed)
                yield pd.DataFrame({"shard": shard, "source_no": numbers, "first": first,
                                    "many": many})[many > 0]

    quotas = (spark.range(shards if rows else 0).mapInPandas(
        draw, "shard long, source_no int, first long, many long")
        .select("shard", "source_no", F.explode(F.expr("sequence(first, first + many - 1)")).alias("number")))
    within = Window.partitionBy("source_no", "pass", "block").orderBy(
        F.xxhash64(F.lit(seed), "pass", "doc_id"), "doc_id")
    return (
        dealt.join(blocks.join(quotas, ["source_no", "number"]), ["source_no", "block"])
        .withColumn("room", F.col("take") - F.sum("size").over(within) + F.col("size"))
        .where("2 * room > size").withColumn("taken", F.col("size"))
        .withColumn("place", F.xxhash64(F.lit(seed), "shard", "pass", "doc_id"))
        .select("doc_id", "pass", "taken", "shard", "place"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    sizes = settled(document_sizes(table(spark, folder, "documents")))
    targets = settled(source_targets(sizes))
    taken = mixed(sizes, targets).groupBy("doc_id").agg(
        F.sum("taken").alias("taken"), F.min("shard").alias("first_shard"))
    return (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
            .drop(targets["source"]).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source", "first_shard"))


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents, shard by shard in random order; a repeated one has a row per ``pass``.

    A column ``pass`` of the documents gives way to that of the mix; all others stay.
    """
    sizes = settled(document_sizes(docs))
    mix = mixed(sizes, settled(source_targets(sizes)))
    rows = docs.drop("pass").select("doc_id", F.struct("*").alias("row"))
    return (rows.join(mix.select("doc_id", "pass", "shard", "place"), "doc_id")
            .repartition("shard").sortWithinPartitions("shard", "place").select("row.*", "pass"))
