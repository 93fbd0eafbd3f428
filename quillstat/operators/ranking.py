"""Global order statistics without a single-task window.

A window ordered over the whole table with no partition puts every row in one
task. Instead, :func:`global_positions` range-partitions the rows, numbers
them inside each (ordered) partition, and adds each partition's offset, which
comes from a table with one row per partition. The numbered rows are
checkpointed so range boundaries stay fixed if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_positions(df: DataFrame, order_cols: list, pos_col: str = "pos") -> DataFrame:
    """``df`` plus a 0-based position in the total order ``order_cols``.

    ``order_cols`` must be a total order (add a unique key last). The result
    also holds ``_n``, the row count.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(pid, _LOCAL_BITS)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a single-partition window here is bounded by the
    # number of partitions, not by the data.
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(F.lit(1))).alias("_n"))
    return (ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
            .withColumn(pos_col, F.col("_off") + local)
            .drop("_mid", "_pid", "_off"))


def tile_of(pos, n, k: int):
    """Tile (1..k) of 0-based position ``pos`` among ``n`` rows.

    With q = n div k and r = n mod k the first r tiles hold q + 1 rows.
    """
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1) \
        .otherwise(r + F.floor((pos - big) / q) + 1).cast("int")


def ntile_profile(df: DataFrame, by: str, k: int, target: str, key: str) -> DataFrame:
    """``k`` near-equal tiles in the order (by, key): size, smallest ``by``, mean target."""
    positioned = global_positions(df.select(by, key, target), [by, key])
    tiled = positioned.withColumn("tile", tile_of(F.col("pos"), F.col("_n"), k))
    return (tiled.groupBy("tile").agg(
        F.count(F.lit(1)).alias("n_authors"),
        F.min(F.col(by)).cast("double").alias("lower_val"),
        F.avg(F.col(target)).cast("double").alias("mean_avg_rating"))
        .orderBy("tile"))


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps its own
    top ``k`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    # The limited frame holds at most k rows, so numbering them in one task is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                      *df.columns)


def weighted_cumulative(df: DataFrame, order_cols: list, weight_col: str,
                        out_col: str = "cum") -> DataFrame:
    """``df`` plus the running sum of ``weight_col`` in the order ``order_cols`` (inclusive).

    Rows are range-partitioned and checkpointed; each range partition gets its
    own running sum (a window per partition, so no task holds more than one
    range) and the totals of all earlier partitions, from a table with one row
    per partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
               .checkpoint(eager=True))
    totals = ordered.groupBy("_pid").agg(F.sum(weight_col).alias("_tot"))
    offsets = totals.select(
        "_pid", (F.sum("_tot").over(Window.orderBy("_pid")) - F.col("_tot")).alias("_off"))
    running = F.sum(weight_col).over(
        Window.partitionBy("_pid").orderBy("_mid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ordered.withColumn("_run", running)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_off") + F.col("_run"))
            .drop("_mid", "_pid", "_run", "_off"))


def _greater(cols: list, values: list):
    """Lexicographic ``cols > values`` with nulls ordered first."""
    expr = F.lit(False)
    for c, v in reversed(list(zip(cols, values))):
        col = F.col(c)
        gt = col.isNotNull() if v is None else (col.isNotNull() & (col > F.lit(v)))
        expr = gt | (col.eqNullSafe(F.lit(v)) & expr)
    return expr


def _equal(cols: list, values: list):
    expr = F.lit(True)
    for c, v in zip(cols, values):
        expr = expr & F.col(c).eqNullSafe(F.lit(v))
    return expr


def drop_leading(df: DataFrame, order_col: str, n: int, tie_cols: list) -> DataFrame:
    """All rows except the first ``n`` in the order (order_col, then tie_cols), nulls first.

    The first ``n`` rows come from a take-ordered (bounded by ``n``); the
    n-th row is the cut. Rows above the cut are kept, and of the rows equal to
    the cut (identical in every column) only those not among the first ``n``
    are put back, so exactly ``n`` rows go even when more rows tie.
    """
    cols = [order_col] + [c for c in tie_cols if c != order_col]
    if n <= 0:
        return df
    first = df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n).collect()
    if not first:
        return df
    cut = [first[-1][c] for c in cols]
    taken_at_cut = sum(1 for r in first if [r[c] for c in cols] == cut)
    above = df.where(_greater(cols, cut))
    at_cut = (df.where(_equal(cols, cut)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
              .select(*df.columns,
                      F.explode(F.array_repeat(F.lit(1),
                                               (F.col("_c") - taken_at_cut).cast("int")))
                      .alias("_x"))
              .drop("_x"))
    return above.unionByName(at_cut)
