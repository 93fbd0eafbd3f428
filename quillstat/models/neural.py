"""A small feed-forward regressor trained data-parallel with federated averaging.

MLlib has no neural regressor, so each round every partition runs a few local
epochs of Adam on its rows with NumPy inside ``mapInArrow`` and returns its
weights and row count; the Spark driver averages the weights by row count
(McMahan et al., 2017) and broadcasts them for the next round. Only weights
(a few hundred numbers) cross between the Spark driver and the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = (16, 32)
DROPOUT = 0.03


def init_weights(n_in: int, seed: int) -> list:
    rng = np.random.default_rng(seed)
    sizes = (n_in,) + LAYERS + (1,)
    out = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)))
        out.append(np.zeros(b))
    return out


def forward(ws: list, x: np.ndarray, rng=None, dropout: float = 0.0):
    acts = [x]
    h = x
    n_layers = len(ws) // 2
    masks = []
    for i in range(n_layers):
        z = h @ ws[2 * i] + ws[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(z, 0.0)
            if rng is not None and dropout > 0:
                m = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
                h = h * m
                masks.append(m)
            else:
                masks.append(None)
        else:
            h = z
        acts.append(h)
    return h[:, 0], acts, masks


def gradients(ws, x, y, rng, dropout):
    pred, acts, masks = forward(ws, x, rng, dropout)
    n = len(y)
    delta = (2.0 / n) * (pred - y)[:, None]
    grads = [None] * len(ws)
    n_layers = len(ws) // 2
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = delta @ ws[2 * i].T
            if masks[i - 1] is not None:
                delta = delta * masks[i - 1]
            delta = delta * (acts[i] > 0)
    return grads


def local_adam(ws, x, y, epochs, seed, lr=0.001, batch=32, dropout=DROPOUT):
    rng = np.random.default_rng(seed)
    ws = [w.copy() for w in ws]
    m = [np.zeros_like(w) for w in ws]
    v = [np.zeros_like(w) for w in ws]
    b1, b2, eps, t = 0.9, 0.999, 1e-7, 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            idx = order[start:start + batch]
            g = gradients(ws, x[idx], y[idx], rng, dropout)
            t += 1
            for k in range(len(ws)):
                m[k] = b1 * m[k] + (1 - b1) * g[k]
                v[k] = b2 * v[k] + (1 - b2) * g[k] * g[k]
                mh = m[k] / (1 - b1 ** t)
                vh = v[k] / (1 - b2 ** t)
                ws[k] = ws[k] - lr * mh / (np.sqrt(vh) + eps)
    return ws


def _flatten(ws):
    return np.concatenate([w.ravel() for w in ws])


def _unflatten(flat, like):
    out, pos = [], 0
    for w in like:
        out.append(flat[pos:pos + w.size].reshape(w.shape))
        pos += w.size
    return out


def fit_network(train: DataFrame, x_cols: list, y_col: str, epochs: int = 100,
                local_epochs: int = 10, seed: int = 42, lr: float = 0.001) -> dict:
    """Train on ``train`` (standardized inputs); returns weights and target scaling.

    ``epochs`` passes over the data are made as ``epochs / local_epochs``
    averaging rounds. The target is scaled by its training mean and sd for
    stable steps and scaled back at prediction time.
    """
    stats = train.agg(F.avg(y_col).alias("m"), F.stddev_pop(y_col).alias("s"),
                      F.count(F.lit(1)).alias("n")).first()
    y_mean, y_sd = stats["m"] or 0.0, stats["s"] or 1.0
    y_sd = y_sd if y_sd > 0 else 1.0
    rows = train.select(*[F.col(c).cast("double") for c in x_cols],
                        ((F.col(y_col) - F.lit(y_mean)) / F.lit(y_sd)).alias("_y")).cache()
    ws = init_weights(len(x_cols), seed)
    rounds = max(1, epochs // max(1, local_epochs))
    schema = pa.schema([("n", pa.int64()), ("w", pa.list_(pa.float64()))])
    for r in range(rounds):
        current = [w.copy() for w in ws]

        def step(batches, current=current, r=r):
            xs, ys = [], []
            for b in batches:
                d = b.to_pydict()
                xs.append(np.column_stack([np.asarray(d[c], dtype=float) for c in x_cols]))
                ys.append(np.asarray(d["_y"], dtype=float))
            if not xs or sum(len(y) for y in ys) == 0:
                return
            x, y = np.vstack(xs), np.concatenate(ys)
            from pyspark import TaskContext
            pid = TaskContext.get().partitionId() if TaskContext.get() else 0
            new = local_adam(current, x, y, local_epochs, seed * 1000 + r * 97 + pid, lr)
            yield pa.RecordBatch.from_pydict({"n": [len(y)], "w": [_flatten(new).tolist()]},
                                             schema=schema)

        parts = rows.mapInArrow(step, "n bigint, w array<double>").collect()
        total = sum(p["n"] for p in parts)
        if total:
            avg = sum(np.asarray(p["w"]) * p["n"] for p in parts) / total
            ws = _unflatten(avg, ws)
    rows.unpersist()
    return {"weights": ws, "y_mean": y_mean, "y_sd": y_sd, "x_cols": list(x_cols)}


def predict(df: DataFrame, net: dict, out: str = "prediction") -> DataFrame:
    """``df`` plus the network's prediction, computed per Arrow batch."""
    ws, cols = net["weights"], net["x_cols"]
    y_mean, y_sd = net["y_mean"], net["y_sd"]
    out_schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def score(batches):
        for b in batches:
            x = np.column_stack([np.asarray(b.column(c).to_pylist(), dtype=float)
                                 for c in cols]) if b.num_rows else np.zeros((0, len(cols)))
            p = forward(ws, x)[0] * y_sd + y_mean if b.num_rows else np.zeros(0)
            yield b.append_column(out, pa.array(p, type=pa.float64()))

    return df.mapInArrow(score, out_schema)
