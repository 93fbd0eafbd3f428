"""Which of very many hashed keys occur in more than one place.

Keys travel as packed arrays: each task sends one row per batch and bucket of the key
space, so Spark moves a few large rows instead of one per key. What is common within a
batch is settled there and one key stands for it, so a key that fills a third of the table
reaches its bucket about once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quillstat.llm.words import mix

KEYS_PER_BUCKET = 2_000_000
PACKED = "bucket int, keys binary, units binary, places binary, known boolean"

_SEVERAL = -1  # stands for more than one unit


def buckets_for(keys: int) -> int:
    """Number of buckets that keeps each small enough for one task."""
    return max(1, -(-keys // KEYS_PER_BUCKET))


def _row(bucket: int, keys, units, places, known: bool) -> tuple:
    return (bucket, keys.tobytes(), units.tobytes(), places.tobytes(), known)


def packed(keys: np.ndarray, units: np.ndarray, places: np.ndarray,
           buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of schema ``PACKED`` for the keys of one batch.

    ``units`` names the unit (int64, not -1) each key is in; ``places`` (int32) is handed
    back for the keys found elsewhere.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    last = np.ones(len(keys), bool)
    last[:-1] = first[1:]
    several = np.zeros(len(keys), bool)
    several[order] = ~(first & last)
    sent = several.copy()
    sent[order[first]] = False
    sent = ~sent
    to = np.where(several, _SEVERAL, units)
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    chosen = np.flatnonzero(sent)
    chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
    edges = np.searchsorted(bucket[chosen], np.arange(buckets + 1, dtype=np.uint64))
    rows = [_row(b, keys[at].astype(np.uint32), to[at], places[at], False)
            for b in range(buckets) if len(at := chosen[edges[b]:edges[b + 1]])]
    if several.any():
        rows.append(_row(int(units[0] % buckets), np.zeros(0, np.uint32), units[several],
                         places[several], True))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()))],
            ["bucket", "keys", "units", "places", "known"])


def _joined(column: list, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _found(rows: pa.Table) -> pa.Table:
    split = {k: rows.filter(pc.equal(rows["known"], k)).to_pydict()
             for k in (True, False)}
    keys = _joined(split[False]["keys"], np.uint32)
    units = _joined(split[False]["units"], np.int64)
    places = _joined(split[False]["places"], np.int32)
    order = np.argsort(keys, kind="stable")
    keys, units, places = keys[order], units[order], places[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else keys[:0]
    if len(keys):
        common = np.minimum.reduceat(units, starts) != np.maximum.reduceat(units, starts)
        use = np.repeat(common, np.diff(np.r_[starts, len(keys)])) & (units != _SEVERAL)
        units, places = units[use], places[use]
    units = np.concatenate([units, _joined(split[True]["units"], np.int64)])
    places = np.concatenate([places, _joined(split[True]["places"], np.int32)])
    order = np.argsort(units, kind="stable")
    units, places = units[order], places[order]
    ids, at = np.unique(units, return_index=True)
    return pa.table({
        "unit": pa.array(ids, pa.int64()), "found": pa.array(np.diff(np.r_[at, len(units)])),
        "places": pa.ListArray.from_arrays(
            pa.array(np.r_[at, len(units)], pa.int32()), pa.array(places, pa.int32()))})


def found_elsewhere(rows: DataFrame) -> DataFrame:
    """Per unit and bucket: how many of its keys another unit has, and their places.

    Keys are told apart by their bucket and 32 more bits, so about one key in a few thousand
    is reported without need; none is missed.
    """
    return rows.groupBy("bucket").applyInArrow(
        _found, "unit long, found long, places array<int>")


def found_counts(rows: DataFrame, parts: int) -> DataFrame:
    """Per unit: how many of its keys another unit has; ``unit, found``.

    A unit has keys in many buckets. Each bucket sends its counts as packed arrays, one for each
    of ``parts`` parts of the units, so that few rows move.
    """
    def send(rows: pa.Table) -> pa.Table:
        counts = _found(rows)
        units, found = counts["unit"].to_numpy(), counts["found"].to_numpy()
        part = (mix(units.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        names, at = np.unique(part[order], return_index=True)
        cuts = np.split(order, at[1:]) if len(names) else []
        return pa.table({"part": names, **{
            name: pa.array([values[cut].tobytes() for cut in cuts], pa.binary())
            for name, values in (("units", units), ("found", found))}})

    def add(rows: pa.Table) -> pa.Table:
        units, which = np.unique(_joined(rows["units"].to_pylist(), np.int64), return_inverse=True)
        total = np.bincount(which, _joined(rows["found"].to_pylist(), np.int64), len(units))
        return pa.table({"unit": units, "found": total.astype(np.int64)})

    return (rows.groupBy("bucket").applyInArrow(send, "part long, units binary, found binary")
            .groupBy("part").applyInArrow(add, "unit long, found long"))
