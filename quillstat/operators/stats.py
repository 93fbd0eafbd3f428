"""Distributions and statistics: the tables behind the analysis charts and fits.

Pattern used throughout: one distributed aggregate produces a bounded set of
statistics (a few numbers, a matrix of at most 15 x 15 sums, or one row per
grid point); only those reach the Spark driver, where closed-form steps (a
small linear solve, a p-value) run. Per-row work stays in native expressions,
or in Arrow batches where a special function (the normal CDF) is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.operators.ranking import global_positions, weighted_cumulative
from quillstat.session import checkpoint_root

QUANTILE_PROBS = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def one_row(df: DataFrame) -> dict:
    """The single row of a global aggregate, as a dict (a bounded result)."""
    return df.first().asDict()


# --------------------------------------------------------------------------- quantiles

def quantiles(df: DataFrame, col: str, probs=QUANTILE_PROBS) -> DataFrame:
    """Interpolated quantiles ``(prob, value)``.

    ``percentile`` keeps a value -> count map per partial aggregate, so its
    memory is bounded by distinct values, not rows; counters such as hits have
    few distinct values even at large scale.
    """
    arr = F.percentile(F.col(col).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return (df.agg(arr.alias("v"))
            .select(F.arrays_zip(ps.alias("prob"), F.col("v").alias("value")).alias("z"))
            .select(F.inline("z"))
            .select(F.col("prob").cast("double"), F.col("value").cast("double")))


def spread_quantiles(df: DataFrame, col, probs, by=None) -> dict:
    """Interpolated quantiles per value of ``by``, for values that are nearly all distinct.

    The rows are sorted over many tasks and only those next to a quantile are fetched, so
    no task holds a whole group. ``by`` must have few values; without it the only key is
    None. Groups without a value are left out.
    """
    group = F.lit(None).cast("string") if by is None else F.col(by) if isinstance(by, str) else by
    value = (F.col(col) if isinstance(col, str) else col).cast("double")
    ranked = global_positions(
        df.select(group.alias("_by"), value.alias("_x"), F.xxhash64(*df.columns).alias("_tie"))
        .where(F.col("_x").isNotNull()), ["_by", "_x", "_tie"])
    groups = ranked.groupBy("_by").agg(F.min("pos").alias("first"), F.count("*").alias("n")).collect()
    places = {g["_by"]: [(g["first"] + math.floor(p * (g["n"] - 1)), p * (g["n"] - 1) % 1) for p in probs]
              for g in groups}
    wanted = {at + k for found in places.values() for at, _ in found for k in (0, 1)}
    values = {r["pos"]: r["_x"] for r in ranked.where(F.col("pos").isin(list(wanted))).collect()}
    return {g: [(1 - part) * values[at] + part * values[at + 1] if part else values[at]
                for at, part in found] for g, found in places.items()}


_BITS = 11  # of a value's 64 bits that one pass of exact_quantiles settles


def exact_quantiles(df: DataFrame, cols: list, probs) -> dict:
    """Interpolated quantiles of several columns, by narrowing and without sorting.

    As bit patterns, doubles have the order of whole numbers. Each pass counts, for all columns
    at once, the values that share the leading bits settled so far by their next bits, and keeps
    for every wanted rank the bits that hold it. ``df`` is read once per pass, six times in all,
    so it should be stored. Columns without a value are left out.
    """
    names = [f"_q{k}" for k in range(len(cols))]
    values = df.select(*(F.col(c).cast("double").alias(n) for c, n in zip(cols, names)))
    counts = one_row(values.agg(*(F.count(n).alias(n) for n in names)))
    at = {(k, p): p * (counts[n] - 1) for k, n in enumerate(names) for p in probs if counts[n]}
    # per wanted rank of a column: the leading bits, and its rank among the values that share them
    found = {(k, rank): (0, rank) for (k, _), place in at.items() for rank in (math.floor(place), math.ceil(place))}
    for shift in range(64 - _BITS, -_BITS, -_BITS):
        shift, bits = max(shift, 0), min(_BITS, _BITS + shift)
        leading = {k: np.unique([lead for (c, _), (lead, _) in found.items() if c == k]).astype(np.uint64)
                   for k in range(len(cols))}

        def count(batches, shift=shift, bits=bits, leading=leading):
            for batch in batches:
                for k, name in enumerate(names):
                    x = batch.column(name).drop_null().to_numpy(zero_copy_only=False) + 0.0  # no -0.0
                    raw = np.where(np.isnan(x), np.nan, x).view(np.uint64)
                    key = np.where(raw >> np.uint64(63), ~raw, raw | np.uint64(1 << 63)) >> np.uint64(shift)
                    key, many = np.unique(key, return_counts=True)
                    use = np.isin(key >> np.uint64(bits), leading[k])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(use.sum(), k, np.int32)), pa.array(key[use].view(np.int64)),
                         pa.array(many[use])], ["k", "key", "n"])

        rows = values.mapInArrow(count, "k int, key long, n long").groupBy("k", "key").agg(F.sum("n").alias("n"))
        held = {}
        for r in rows.collect():
            key = r["key"] % (1 << 64)
            held.setdefault((r["k"], key >> bits), []).append((key, r["n"]))
        for place, (lead, rank) in found.items():
            for key, n in sorted(held[place[0], lead]):
                if rank < n:
                    found[place] = key, rank
                    break
                rank -= n

    def value(k: int, rank: int) -> float:
        key = found[k, rank][0]
        raw = key ^ (1 << 63) if key >> 63 else ~key % (1 << 64)
        return float(np.uint64(raw).view(np.float64))

    out = {}
    for (k, _), place in at.items():
        low, part = math.floor(place), place % 1
        out.setdefault(cols[k], []).append(
            (1 - part) * value(k, low) + part * value(k, low + 1) if part else value(k, low))
    return out


def approx_quantiles(df: DataFrame, col: str, probs=QUANTILE_PROBS,
                     rel_error: float = 0.0005) -> DataFrame:
    """Quantiles that are actual values, with rank error at most ``rel_error * N``.

    ``percentile_approx`` runs a mergeable sketch with constant memory per
    task; accuracy ``1 / rel_error`` bounds the rank error.
    """
    acc = int(math.ceil(1.0 / rel_error))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    v = F.percentile_approx(F.col(col), ps, acc)
    return (df.agg(v.alias("v"))
            .select(F.arrays_zip(ps.alias("prob"), F.col("v").alias("value")).alias("z"))
            .select(F.inline("z"))
            .select(F.col("prob").cast("double"), F.col("value").cast("bigint")))


def profile(df: DataFrame, cols: list) -> DataFrame:
    """Per column: min, quartiles, mean, max, row count and missing count."""
    checkpoint_root(df.sparkSession)
    df = df.select(*cols).checkpoint()
    quarters = exact_quantiles(df, cols, (0.25, 0.5, 0.75))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"min{i}"),
                 F.avg(x).alias(f"mean{i}"), F.max(x).alias(f"max{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"miss{i}")]
    wide = df.agg(*aggs)

    def quarter(c, k):
        return F.lit(quarters[c][k] if c in quarters else None).cast("double")

    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"min{i}").alias("min"),
        quarter(c, 0).alias("q1"), quarter(c, 1).alias("median"),
        F.col(f"mean{i}").alias("mean"), quarter(c, 2).alias("q3"),
        F.col(f"max{i}").alias("max"), F.col("_n").alias("n_rows"),
        F.col(f"miss{i}").cast("bigint").alias("n_missing")) for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


# --------------------------------------------------------------------------- histograms

def _bin_expr(v, lo, hi, k):
    """Left-closed equal-width bin 1..k over [lo, hi]; hi goes to bin k; one bin if lo = hi."""
    width = (F.lit(hi) - F.lit(lo)) / k if hi != lo else None
    if width is None:
        return F.lit(1)
    b = F.floor((v - F.lit(lo)) / width) + 1
    return F.least(b, F.lit(k)).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 30, log_counts: bool = False) -> DataFrame:
    """Equal-width counts and density ``n / (N * width)``; empty bins included.

    One aggregate finds lo, hi and N; the binning pass is a native projection
    and a partial-aggregated ``groupBy``; the bin table is ``range(k)``.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    s = one_row(vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                         F.count(F.lit(1)).alias("n")))
    lo, hi, n = s["lo"], s["hi"], s["n"]
    schema = "bin int, lower double, upper double, n bigint, density double"
    if log_counts:
        schema += ", log10_n double"
    if n == 0:
        return spark.createDataFrame([], schema)
    k = bins if hi > lo else 1
    width = (hi - lo) / k if hi > lo else 0.0
    counts = (vals.select(_bin_expr(F.col("v"), lo, hi, k).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    out = (grid.join(counts, "bin", "left")
           .select("bin",
                   (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                   (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    density = (F.col("n") / F.lit(n * width)) if width > 0 else F.lit(None).cast("double")
    out = out.withColumn("density", density.cast("double"))
    if log_counts:
        out = out.withColumn("log10_n", F.when(F.col("n") > 0, F.log10(F.col("n").cast("double"))))
    return out.orderBy("bin")


def date_histogram(df: DataFrame, col: str, days: int = 300) -> DataFrame:
    """Rows per fixed span of ``days`` counted from 1970-01-01; empty spans included."""
    spark = df.sparkSession
    span = F.floor(F.unix_date(F.col(col)) / days).cast("bigint")
    counts = (df.where(F.col(col).isNotNull()).select(span.alias("span"))
              .groupBy("span").agg(F.count(F.lit(1)).alias("n")))
    s = one_row(counts.agg(F.min("span").alias("a"), F.max("span").alias("b")))
    if s["a"] is None:
        return spark.createDataFrame([], "span_start date, n bigint")
    grid = spark.range(s["a"], s["b"] + 1).select(F.col("id").alias("span"))
    return (grid.join(counts, "span", "left")
            .select(F.date_from_unix_date((F.col("span") * days).cast("int")).alias("span_start"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("span_start"))


def density_2d(df: DataFrame, x: str, y: str, bins: int = 30, edges: bool = False) -> DataFrame:
    """Point counts on a ``bins`` x ``bins`` grid, each axis binned by its own range.

    ``edges`` adds the lower ends ``x_lower`` and ``y_lower`` of the bins.
    """
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    s = one_row(pts.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                        F.min("y").alias("ylo"), F.max("y").alias("yhi")))
    if s["xlo"] is None:
        return df.sparkSession.createDataFrame(
            [], "x_bin int, y_bin int, n bigint" + ", x_lower double, y_lower double" * edges)
    kx = bins if s["xhi"] > s["xlo"] else 1
    ky = bins if s["yhi"] > s["ylo"] else 1
    counts = (pts.select(_bin_expr(F.col("x"), s["xlo"], s["xhi"], kx).alias("x_bin"),
                         _bin_expr(F.col("y"), s["ylo"], s["yhi"], ky).alias("y_bin"))
              .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n")))
    if edges:
        for axis in "xy":
            lo, hi = s[f"{axis}lo"], s[f"{axis}hi"]
            counts = counts.withColumn(f"{axis}_lower", F.lit(lo) + (F.col(f"{axis}_bin") - 1) * F.lit(hi - lo) / bins)
    return counts


# --------------------------------------------------------------------------- kernel density

def kde_bandwidth(df: DataFrame, col: str) -> dict:
    """Silverman's rule of thumb: 0.9 * min(sd, IQR / 1.34) * n^(-1/5).

    If that minimum is 0 (or undefined) fall back to sd, then |a value| (all
    values are then equal), then 1.
    """
    x = F.col(col).cast("double")
    s = one_row(df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"),
                       F.min(x).alias("lo"), F.max(x).alias("hi")))
    n, sd = s["n"], s["sd"]
    quarters = spread_quantiles(df, col, (0.25, 0.75)).get(None)
    iqr = quarters[1] - quarters[0] if quarters else None
    cands = [v for v in (sd, (iqr / 1.34) if iqr is not None else None) if v is not None]
    lo_v = min(cands) if cands else 0.0
    if not lo_v or math.isnan(lo_v):
        lo_v = sd if (sd and not math.isnan(sd)) else 0.0
        if not lo_v:
            lo_v = abs(s["lo"]) if s["lo"] else 1.0
    bw = 0.9 * lo_v * n ** (-0.2)
    return {"n": n, "bw": bw, "lo": s["lo"], "hi": s["hi"]}


def kernel_density(df: DataFrame, col: str, points: int = 512,
                   ends: tuple[float, float] | None = None) -> DataFrame:
    """Exact Gaussian KDE on an even grid of ``points`` from min - 3 bw to max + 3 bw.

    ``ends`` sets another first and last point. ``df`` is read three times, so it should be stored.

    Values are first reduced to (value, count); each task then adds its
    values' kernels onto the grid with NumPy and emits one partial row per
    grid point, and a ``groupBy`` sums the partials. No pairs are formed
    beyond one task's batch against the fixed grid.
    """
    spark = df.sparkSession
    p = kde_bandwidth(df, col)
    if not p["n"]:
        return spark.createDataFrame([], "point int, x double, density double")
    n, bw = p["n"], p["bw"]
    a, b = ends or (p["lo"] - 3 * bw, p["hi"] + 3 * bw)
    grid = np.linspace(a, b, points)
    vc = (df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
          .groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w")))

    def partial(batches):
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy()
            w = pdf["w"].to_numpy()
            for start in range(0, len(v), 2048):
                z = (grid[None, :] - v[start:start + 2048, None]) / bw
                acc += (w[start:start + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(1, points + 1, dtype=np.int32), "s": acc})

    sums = vc.mapInPandas(partial, "point int, s double").groupBy("point").agg(F.sum("s").alias("s"))
    step = (b - a) / (points - 1) if points > 1 else 0.0
    norm = 1.0 / (n * bw * math.sqrt(2 * math.pi))
    return (sums.select("point",
                        (F.lit(a) + (F.col("point") - 1) * F.lit(step)).alias("x"),
                        (F.col("s") * F.lit(norm)).alias("density"))
            .orderBy("point"))


# --------------------------------------------------------------------------- trends

def varying(c) -> Column:
    """Aggregate: whether a column has two different values.

    Merged sums of squares can end just above 0 for a constant column, so they can't tell.
    """
    return F.min(c) < F.max(c)


def linear_trend(df: DataFrame, x: str, y: str, scale: str = "raw") -> DataFrame:
    """Least-squares line of y on x, raw or log-log (base 10, positive values only)."""
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    if scale == "log":
        pts = df.where((xv > 0) & (yv > 0)).select(F.log10(xv).alias("x"), F.log10(yv).alias("y"))
    else:
        pts = df.select(xv.alias("x"), yv.alias("y")).where(
            F.col("x").isNotNull() & F.col("y").isNotNull())
    sxx = F.regr_sxx("y", "x")
    sxy = F.regr_sxy("y", "x")
    syy = F.regr_syy("y", "x")
    varies, y_varies = varying("x"), varying("y")
    return pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies, sxy / sxx).alias("slope"),
        F.when(varies, F.avg("y") - sxy / sxx * F.avg("x")).alias("intercept"),
        F.when(varies & y_varies, sxy * sxy / (sxx * syy)).alias("r2"),
    ).select(F.lit(x).alias("x_column"), F.lit(scale).alias("scale"), "n", "slope",
             "intercept", "r2")


def _spline_basis(u: np.ndarray, inner: list) -> np.ndarray:
    """Cubic B-splines on [0, 1] with the given inner knots, one column each."""
    t = np.r_[[0.0] * 4, inner, [1.0] * 4]
    place = np.clip(np.searchsorted(t, u, "right") - 1, 3, len(t) - 5)
    basis = (place[:, None] == np.arange(len(t) - 1)).astype(float)
    for degree in range(1, 4):
        width = t[degree:] - t[:-degree]
        safe = np.where(width > 0, width, 1.0)
        rise = np.where(width > 0, (u[:, None] - t[:-degree]) / safe, 0.0)
        fall = np.where(width > 0, (t[degree:] - u[:, None]) / safe, 0.0)
        basis = rise[:, :-1] * basis[:, :-1] + fall[:, 1:] * basis[:, 1:]
    return basis


def smooth_trend(df: DataFrame, x: str, y: str, knots: int = 10, points: int = 101) -> DataFrame:
    """Least-squares cubic regression spline of y on x, knots at interpolated quantiles.

    Knots are the distinct quantiles j / (knots + 1) strictly inside (min, max). Each task
    returns one small matrix of cross-products of B-splines; their sum is solved on the
    Spark driver. B-splines stay independent where x is heavily skewed.
    """
    spark = df.sparkSession
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    probs = [j / (knots + 1) for j in range(1, knots + 1)]
    s = one_row(pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                        F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")))
    lo, hi = s["lo"], s["hi"]
    if lo is None:
        return spark.createDataFrame([], "point int, x double, fitted double")
    span = (hi - lo) if hi > lo else 1.0
    inner = [(q - lo) / span for q in sorted({q for q in s["q"] if lo < q < hi})]
    size = len(inner) + 4

    def products(batches):
        total = np.zeros((size, size + 1))
        for pdf in batches:
            basis = _spline_basis((pdf["x"].to_numpy() - lo) / span, inner)
            total += basis.T @ np.column_stack([basis, pdf["y"].to_numpy()])
        yield pd.DataFrame({"place": np.arange(total.size), "part": total.ravel()})

    sums = (pts.mapInPandas(products, "place int, part double").groupBy("place")
            .agg(F.sum("part").alias("total")).orderBy("place").collect())
    both = np.array([r["total"] for r in sums]).reshape(size, size + 1)
    scale = np.sqrt(np.maximum(np.diag(both), 1e-300))
    coef = np.linalg.pinv(both[:, :size] / np.outer(scale, scale), rcond=1e-13,
                          hermitian=True) @ (both[:, size] / scale) / scale
    at = np.linspace(0.0, 1.0, points) if points > 1 else np.zeros(1)
    fitted = _spline_basis(at, inner) @ coef
    return spark.createDataFrame(
        [(i, float(lo + u * (hi - lo)), float(f)) for i, (u, f) in enumerate(zip(at, fitted))],
        "point int, x double, fitted double")


# --------------------------------------------------------------------------- correlation

def correlation_matrix(df: DataFrame, cols: list) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both values are present.

    Each row is unpivoted into one (a, b, x, y) entry per unordered pair, and
    one ``groupBy`` computes ``regr_sxx``, ``regr_syy`` and ``regr_sxy`` with a
    stable streaming update and map-side partial aggregation (one partial row
    per pair and task). These skip rows with a null in either column, and r is
    null, never an error, for a constant column or fewer than two rows.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                 F.col(cols[i]).cast("double").alias("y"),
                                 F.col(cols[j]).cast("double").alias("x"))
                        for i, j in pairs])
    long = df.select(F.inline(entries))
    sums = long.groupBy("i", "j").agg(F.regr_sxx("y", "x").alias("sxx"),
                                      F.regr_syy("y", "x").alias("syy"),
                                      F.regr_sxy("y", "x").alias("sxy"),
                                      (varying(F.when(F.col("y").isNotNull(), F.col("x")))
                                       & varying(F.when(F.col("x").isNotNull(), F.col("y")))).alias("vary"))
    defined = F.col("vary")
    # Clamp rounding noise; greatest/least skip nulls, so clamp inside the guard.
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
                                                 F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    names = F.array(*[F.lit(c) for c in cols])
    one = sums.select(names[F.col("i")].alias("a"), names[F.col("j")].alias("b"), r.alias("r"))
    other = one.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "r")
    return one.unionByName(other)


# --------------------------------------------------------------------------- distribution fits

def _norm_cdf(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))


def fit_lognormal(df: DataFrame, col: str) -> dict:
    """meanlog, sdlog (divisor n - 1) and sdlog_mle (divisor n) of ``ln x`` for x > 0."""
    y = F.ln(F.col(col).cast("double"))
    s = one_row(df.where(F.col(col) > 0).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("meanlog"),
        F.stddev_samp(y).alias("sdlog"), F.stddev_pop(y).alias("sdlog_mle")))
    return s


def ks_normal(df: DataFrame, col: str, mean: float, sd: float) -> float:
    """Kolmogorov-Smirnov D of ``col`` against Normal(mean, sd).

    Values are reduced to (value, count), ordered by range partitioning, and
    given their cumulative counts (:func:`weighted_cumulative`); each task then
    evaluates the normal CDF on an Arrow batch and reports its largest gap.
    """
    vc = (df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
          .groupBy("v").agg(F.count(F.lit(1)).alias("w")))
    cum = weighted_cumulative(vc, ["v"], "w", "cum")
    n_total = one_row(vc.agg(F.sum("w").alias("n")))["n"]
    if not n_total or sd is None or not sd > 0:
        return None
    n = float(n_total)

    def gaps(batches):
        best = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            f = _norm_cdf((pdf["v"].to_numpy() - mean) / sd)
            at = pdf["cum"].to_numpy() / n
            before = (pdf["cum"].to_numpy() - pdf["w"].to_numpy()) / n
            best = max(best, float(np.max(np.abs(at - f))), float(np.max(np.abs(before - f))))
        yield pd.DataFrame({"d": [best]})

    return one_row(cum.mapInPandas(gaps, "d double").agg(F.max("d").alias("d")))["d"]


def ks_pvalue(d: float, n: int) -> float:
    """Large-sample two-sided KS p-value, the series summed until its terms vanish."""
    if d is None or not n:
        return None
    z = n * d * d
    if z < 0.04:  # the p-value is 1 to more digits than a double holds
        return 1.0
    total, k, term = 0.0, 1, 1.0
    while term > 1e-18:
        term = math.exp(-2.0 * k * k * z)
        total += term if k % 2 else -term
        k += 1
    return min(1.0, max(0.0, 2.0 * total))


def lognormal_fit(df: DataFrame, col: str) -> DataFrame:
    """Log-normal fit of ``col`` with a one-sample KS test of ``ln x`` against it."""
    spark = df.sparkSession
    fit = fit_lognormal(df, col)
    logs = df.where(F.col(col) > 0).select(F.ln(F.col(col).cast("double")).alias("y"))
    d = ks_normal(logs, "y", fit["meanlog"], fit["sdlog"]) if fit["n"] else None
    row = (int(fit["n"]), fit["meanlog"], fit["sdlog"], fit["sdlog_mle"], d,
           ks_pvalue(d, fit["n"]))
    return spark.createDataFrame(
        [row], "n bigint, meanlog double, sdlog double, sdlog_mle double, ks_d double, ks_p double")


def fitted_density_grid(df: DataFrame, col: str, points: int = 1000) -> DataFrame:
    """Fitted log-normal and normal densities on an even grid from 0 to the max."""
    spark = df.sparkSession
    fit = fit_lognormal(df, col)
    x = F.col(col).cast("double")
    s = one_row(df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("sd"), F.max(x).alias("hi")))
    hi = s["hi"] or 0.0
    step = hi / (points - 1) if points > 1 else 0.0
    g = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    gx = (F.col("point") - 1) * F.lit(step)
    ml, sl, m, sd = fit["meanlog"], fit["sdlog"], s["m"], s["sd"]

    def lnorm(xc):
        if ml is None or not sl:
            return F.lit(None).cast("double")
        z = (F.ln(xc) - F.lit(ml)) / F.lit(sl)
        return F.when(xc > 0, F.exp(-0.5 * z * z) / (xc * F.lit(sl * math.sqrt(2 * math.pi)))) \
            .otherwise(F.lit(0.0))

    def norm(xc):
        if m is None or not sd:
            return F.lit(None).cast("double")
        z = (xc - F.lit(m)) / F.lit(sd)
        return F.exp(-0.5 * z * z) / F.lit(sd * math.sqrt(2 * math.pi))

    return g.select("point", gx.alias("x")).select(
        "point", "x", lnorm(F.col("x")).alias("lognormal"), norm(F.col("x")).alias("normal"))


# --------------------------------------------------------------------------- least squares

def _betacf(a, b, x):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c
        c = c if abs(c) > 1e-300 else 1e-300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c
        c = c if abs(c) > 1e-300 else 1e-300
        de = d * c
        h *= de
        if abs(de - 1.0) < 1e-15:
            break
    return h


def _betainc(a, b, x):
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    return _betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def triangle(df: DataFrame, features: list, target: str) -> tuple[int, np.ndarray]:
    """Number of rows, and the triangular factor R of the columns (1, features, target).

    Tall-skinny QR: each task reduces its rows to one small triangle, and the triangles, put on
    top of each other, are reduced again. No squares are summed, so digits are kept however
    different the sizes of the features are. Rows with a null are left out.
    """
    cols = [*features, target]
    size = len(cols) + 1

    def reduce_rows(batches):
        n, top = 0, np.zeros((0, size))
        for pdf in batches:
            rows = np.column_stack([np.ones(len(pdf)), pdf.to_numpy()])
            n, top = n + len(pdf), np.linalg.qr(np.vstack([top, rows]), mode="r")
        if n:
            yield pd.DataFrame({"n": [n], "r": [top.ravel().tolist()]})

    def reduce_triangles(batches):
        n, top = 0, np.zeros((0, size))
        for pdf in batches:
            for many, r in zip(pdf["n"], pdf["r"]):
                n, top = n + many, np.linalg.qr(np.vstack([top, np.reshape(r, (-1, size))]), mode="r")
        if n:
            yield pd.DataFrame({"n": [n], "r": [top.ravel().tolist()]})

    schema = "n long, r array<double>"
    rows = df.select(*(F.col(c).cast("double").alias(c) for c in cols)).dropna()
    last = rows.mapInPandas(reduce_rows, schema).repartition(16).mapInPandas(reduce_triangles, schema).collect()
    if not last:
        return 0, np.zeros((size, size))
    stacked = np.linalg.qr(np.vstack([np.reshape(r["r"], (-1, size)) for r in last]), mode="r")
    return sum(r["n"] for r in last), np.vstack([stacked, np.zeros((size - len(stacked), size))])


def _coefficients(n: int, r: np.ndarray) -> np.ndarray | None:
    """Least-squares coefficients, intercept first; None if they are not defined."""
    k = len(r) - 2
    own = r[1:k + 1, 1:k + 1]  # of the features less their means
    spread, size = np.linalg.norm(own, axis=0), np.linalg.norm(r[:, 1:k + 1], axis=0)
    if n <= k + 1 or (spread <= 1e-12 * size).any():
        return None
    noise = 1e-10 + 1e-14 * (size / spread).max()  # of features far from 0 more digits are lost
    if np.linalg.svd(own / spread, compute_uv=False).min() < noise:
        return None
    return np.linalg.solve(r[:k + 1, :k + 1], r[:k + 1, k + 1])


def ols(df: DataFrame, target: str, features: list) -> DataFrame:
    """Ordinary least squares with an intercept, as a coefficient table.

    Undefined values are null: all of them with dependent features or no more rows than terms.
    """
    spark, k = df.sparkSession, len(features)
    n, r = triangle(df, features, target)
    beta, terms = _coefficients(n, r), ["(Intercept)", *features]
    schema = ("term string, estimate double, std_error double, t_value double, p_value double, "
              "n bigint, r2 double, adj_r2 double, f_stat double")
    if beta is None:
        return spark.createDataFrame([(t, None, None, None, None, n, None, None, None) for t in terms], schema)
    sse, syy, dof = float(r[k + 1, k + 1]) ** 2, float((r[1:, k + 1] ** 2).sum()), n - k - 1
    constant = syy <= 1e-24 * float((r[:, k + 1] ** 2).sum())
    r2 = None if constant else 1.0 - sse / syy
    adj = None if r2 is None else 1.0 - (1.0 - r2) * (n - 1) / dof
    f = None if r2 is None or r2 >= 1.0 else (r2 / k) / ((1.0 - r2) / dof)
    errors = np.linalg.norm(np.linalg.inv(r[:k + 1, :k + 1]), axis=1) * math.sqrt(sse / dof)
    out = []
    for t, est, error in zip(terms, beta.tolist(), errors.tolist()):
        tv = est / error if error > 0 else None
        out.append((t, est, error, _num(tv), None if tv is None else t_two_sided_p(tv, dof),
                    n, _num(r2), _num(adj), _num(f)))
    return spark.createDataFrame(out, schema)


def residual_summary(df: DataFrame, target: str, features: list) -> DataFrame:
    """Quartiles of the residuals of :func:`ols` and the standard error of the fit, in one row.

    Where the model has no estimates, all but the number of rows is null. ``df`` is read several
    times, so it should be stored.
    """
    n, r = triangle(df, features, target)
    beta, k = _coefficients(n, r), len(features)
    names = ("min_residual", "q1_residual", "median_residual", "q3_residual", "max_residual")
    schema = "n bigint, " + ", ".join(f"{c} double" for c in names) + ", df bigint, resid_std_error double"
    if beta is None:
        return df.sparkSession.createDataFrame([(n, *[None] * 7)], schema)
    fitted = sum((F.lit(b) * F.col(c).cast("double") for b, c in zip(beta[1:].tolist(), features)), F.lit(float(beta[0])))
    residuals = df.select((F.col(target).cast("double") - fitted).alias("residual"))
    quarters = exact_quantiles(residuals, ["residual"], (0.0, 0.25, 0.5, 0.75, 1.0))["residual"]
    dof = n - k - 1
    return df.sparkSession.createDataFrame([(n, *quarters, dof, abs(float(r[k + 1, k + 1])) / math.sqrt(dof))], schema)


def remove_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows inside [q1 - k IQR, q3 + k IQR], both ends inclusive (interpolated quartiles)."""
    q = spread_quantiles(df, col, (0.25, 0.75)).get(None)
    if q is None:
        return df
    iqr = q[1] - q[0]
    return df.where(F.col(col).between(q[0] - k * iqr, q[1] + k * iqr))
