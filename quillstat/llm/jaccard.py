"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at
least 80 %. The join loses no link and never lists the pairs of a group:

1. Documents with equal sets count as one. A set whose shingles occur elsewhere too rarely
   to reach the similarity is left out; half of the hash space is enough to tell.
2. The remaining sets are put in one global order, from rare to common shingles, and then
   in blocks: connected components of the sets that share one of their first shingles (the
   prefix-filter rule), so that every link lies within a block.
3. In each block the ordered sets are stored in a prefix tree. A set is compared with all
   others in one pass down the tree that shares the overlap of common paths; subtrees whose
   remaining length cannot reach the similarity, or whose sets all have their component,
   are skipped. A large block is cut into chunks that meet pairwise.

Edge cases: letters A-Z count as lower case. A text of fewer than five words has one
shingle, the whole sequence. Null, empty and blank texts have an empty set, link with
nothing and are their own component. Document ids must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.components import components
from quillstat.llm.shared_keys import PACKED, buckets_for, found_counts, packed
from quillstat.llm.stored import settled, table
from quillstat.llm.words import grams, slices, words_of

SHINGLE = 5
PERCENT = 80
PACK_BYTES = 1 << 20  # text whose sets go into one row
CHUNK_SHINGLES = 4_000_000  # shingles of a block that one task holds

_HALF = np.uint64(1 << 63)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = words_of(column)
    hashes = words.hashes(lower=True)
    runs = grams(hashes, size)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            own = np.sort(runs[a:b - size + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        else:
            yield grams(hashes[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0]


def _print(own: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    spread = own * np.uint64(0x9FB21C651E98DF25)
    both = np.array([own.sum(dtype=np.uint64), (spread ^ (spread >> np.uint64(29))).sum(
        dtype=np.uint64)]).view(np.int64)
    return int(both[0]), int(both[1])


def set_sizes(docs: DataFrame) -> DataFrame:
    """Size of each document's set, how much of it lies in the lower half, its 128 bits."""

    def measure(batches):
        for batch in slices(batches, "text"):
            rows = [(len(s), int(np.searchsorted(s, _HALF)), *_print(s))
                    for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                ["doc_id", "n", "n_low", "f1", "f2"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, n long, n_low long, f1 long, f2 long")


def _common_shingles(docs: DataFrame, shingles: int) -> DataFrame:
    """How many lower-half shingles of each set occur in another set, by the set's ``f1``."""
    buckets = buckets_for(shingles)

    def send(batches):
        for batch in slices(batches, "text"):
            sets = {_print(s)[0]: s[:np.searchsorted(s, _HALF)]
                    for s in shingle_sets(batch.column("text"))}
            keys = np.concatenate(list(sets.values())) * np.uint64(2)
            if len(keys):
                units = np.repeat(np.array(list(sets), np.int64), list(map(len, sets.values())))
                yield from packed(keys, units, np.zeros(len(keys), np.int32), buckets)

    rows = docs.select("text").mapInArrow(send, PACKED)
    return found_counts(rows, buckets)


def _packed_sets(docs: DataFrame) -> DataFrame:
    """Whole sets, many documents to a row; ``batch`` is the first document's id."""

    def build(batches):
        for batch in slices(batches, "text", PACK_BYTES):
            sets = list(shingle_sets(batch.column("text")))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), *(pa.array([x.tobytes()], pa.binary()) for x in (
                    ids, np.array(list(map(len, sets)), np.int64), np.concatenate(sets)))],
                ["batch", "ids", "sizes", "shingles"])

    return docs.mapInArrow(build, "batch long, ids binary, sizes binary, shingles binary")


def _starts(packs: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Sets that can still link, without shingles no other set has.

    ``first`` holds, in order from rare to common shingles, those of which two similar sets
    must have one in common. Each batch asks once for each distinct shingle.
    """
    edges = np.array([-(-(b << 64) // buckets) for b in range(1, buckets)], np.uint64)

    def ask(batches):
        for batch in batches:
            for name, blob in zip(*(batch.column(c).to_pylist() for c in ("batch", "shingles"))):
                keys, times = np.unique(np.frombuffer(blob, np.uint64), return_counts=True)
                cuts = np.r_[0, np.searchsorted(keys, edges), len(keys)]
                rows = [(b, name, keys[i:j].astype(np.uint32).tobytes(),
                         times[i:j].astype(np.uint32).tobytes())
                        for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)], ["bucket", "batch", "keys", "times"])

    def answer(rows: pa.Table) -> pa.Table:
        sent = rows["keys"].to_pylist()
        keys = np.frombuffer(b"".join(sent), np.uint32)
        times = np.frombuffer(b"".join(rows["times"].to_pylist()), np.uint32)
        _, which = np.unique(keys, return_inverse=True)
        total = np.bincount(which, times).astype(np.uint32)[which] if len(keys) else times
        at = np.r_[0, np.cumsum([len(k) // 4 for k in sent])]
        return pa.table({"batch": rows["batch"], "bucket": rows["bucket"], "times": pa.array(
            [total[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())})

    def choose(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = (np.frombuffer(row[c], np.int64) for c in ("ids", "sizes"))
                own = np.frombuffer(row["shingles"], np.uint64)
                parts = sorted(row["answers"], key=lambda r: r["bucket"])
                total = np.frombuffer(b"".join(r["times"] for r in parts), np.uint32)
                total = total[np.unique(own, return_inverse=True)[1]]
                out, at = [], np.r_[0, np.cumsum(sizes)]
                for name, n, i, j in zip(ids.tolist(), sizes.tolist(), at[:-1], at[1:]):
                    use = total[i:j] > 1
                    need, left = -(-percent * n // 100), int(use.sum())
                    if left >= need:
                        kept = own[i:j][use]
                        kept = kept[np.lexsort((kept, total[i:j][use]))]
                        out.append((name, n, kept.tobytes(),
                                    kept[:left - need + 1].view(np.int64)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (
                            pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                        ["doc_id", "n", "shingles", "first"])

    answers = (packs.select("batch", "shingles")
               .mapInArrow(ask, "bucket long, batch long, keys binary, times binary")
               .groupBy("bucket").applyInArrow(answer, "batch long, bucket long, times binary")
               .groupBy("batch").agg(F.collect_list(F.struct("bucket", "times")).alias("answers")))
    return packs.join(answers, "batch").mapInArrow(
        choose, "doc_id long, n long, shingles binary, first array<long>")


class PrefixTree:
    """Ordered sets stored so that equal beginnings share a path.

    ``values`` holds the sets end to end, each ascending, ``at`` where they start and end,
    ``sizes`` how large each set is with the members left out of ``values``. A node stands
    for the run of members between two branchings.
    """

    def __init__(self, values: np.ndarray, at: np.ndarray, sizes: np.ndarray):
        self.values, self.at, self.sizes = values, at, sizes
        runs = [values[a:b] for a, b in zip(at[:-1], at[1:])]
        keys = [r.astype(">u4").tobytes() for r in runs]
        above, depth, source, ends, closed = [-1], [0], [0], [-1], []
        path, before = [0], None
        for x in sorted(range(len(runs)), key=keys.__getitem__):
            shared = 0
            if before is not None:
                n = min(len(runs[before]), len(runs[x]))
                differ = runs[before][:n] != runs[x][:n]
                shared = int(differ.argmax()) if differ.any() else n
            below = None
            while depth[path[-1]] > shared:
                below = path.pop()
                if depth[path[-1]] >= shared:
                    closed.append(below)
            if below is not None and depth[path[-1]] < shared:  # part the run here
                above.append(path[-1]), depth.append(shared), source.append(before)
                ends.append(-1)
                above[below] = len(above) - 1
                closed.append(below)
                path.append(above[below])
            elif below is not None and closed[-1:] != [below]:
                closed.append(below)
            above.append(path[-1]), depth.append(len(runs[x])), source.append(x), ends.append(x)
            path.append(len(above) - 1)
            before = x
        closed += path[::-1]
        self.left = np.zeros(len(above), np.int64)   # sets below that are still to be found
        least, most = [1 << 62] * len(above), [0] * len(above)
        for node in closed:
            up = above[node]
            if ends[node] >= 0:
                self.left[node] += 1
                least[node] = min(least[node], int(sizes[ends[node]]))
            if up >= 0:
                most[node] += depth[node] - depth[up]
                self.left[up] += self.left[node]
                least[up], most[up] = min(least[up], least[node]), max(most[up], most[node])
        self.above, self.ends = above, np.array(ends)
        self.node_of = {x: node for node, x in enumerate(ends) if x >= 0}
        self.least, self.most = np.array(least), np.array(most)
        up, depth = np.array(above), np.array(depth)
        passed = np.where(up >= 0, depth[up], 0)
        self.start, self.length = at[np.array(source)] + passed, depth - passed
        self.below = np.argsort(up, kind="stable")
        self.first = np.searchsorted(up[self.below], np.arange(len(up) + 1))
        self.marked = np.zeros(int(values.max()) + 2, np.int64)

    def remove(self, x: int) -> None:
        """Leave set x out of later searches."""
        node = self.node_of[x]
        self.ends[node] = -1
        while node >= 0:
            self.left[node] -= 1
            node = self.above[node]

    def similar(self, x: int, percent: int) -> list[int]:
        """The sets in the tree whose similarity with set x is at least ``percent``.

        All branches are followed side by side. One ends when even its longest remainder
        would leave the overlap too small for its smallest set.
        """
        own, size = self.values[self.at[x]:self.at[x + 1]], self.sizes[x]
        self.marked[own] = 1
        nodes, overlap, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(nodes):
            first = self.values[np.minimum(self.start[nodes], len(self.values) - 1)]
            passed = np.where(self.length[nodes] > 0, np.searchsorted(own, first), 0)
            reach = overlap + np.minimum(len(own) - passed, self.most[nodes])
            use = (self.left[nodes] > 0) & (
                (100 + percent) * reach >= percent * (size + self.least[nodes]))
            nodes, overlap = nodes[use], overlap[use]
            overlap = overlap + self._hits(self.start[nodes], self.length[nodes])
            ends = self.ends[nodes]
            hit = (ends >= 0) & (
                (100 + percent) * overlap >= percent * (size + self.sizes[ends]))
            found += ends[hit].tolist()
            first, many = self.first[nodes], self.first[nodes + 1] - self.first[nodes]
            nodes = self.below[_ranges(first, many)]
            overlap = np.repeat(overlap, many)
        self.marked[own] = 0
        return found

    def _hits(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        total = np.concatenate(
            [[0], np.cumsum(self.marked[self.values[_ranges(start, length)]])])
        to = np.cumsum(length)
        return total[to] - total[to - length]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start:start + length``, end to end."""
    to = np.cumsum(length)
    return np.arange(to[-1] if len(to) else 0) + np.repeat(start - to + length, length)


def linked(sets: list[np.ndarray], sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set the first set of its component under the similarity.

    ``sets`` are arrays of distinct hashes, without some or all of those that no other set
    has; ``sizes`` counts those too. Hashes that one set alone has, and sets left with too
    few others, are put aside first: they cannot make a link. A component grows from its
    first set on, and each of its sets is compared only with sets not found yet.
    """
    component = np.arange(len(sets))
    owner = np.repeat(component, [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    while len(values):
        _, values, times = np.unique(values, return_inverse=True, return_counts=True)
        keep = times[values] > 1
        left = np.bincount(owner[keep], minlength=len(sets))
        keep &= (100 * left >= percent * sizes)[owner]
        if keep.all():
            break
        values, owner = values[keep], owner[keep]
    if not len(values):
        return component
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    values = rank[values]
    order = np.lexsort((values, owner))
    members, at = np.unique(owner[order], return_index=True)
    tree = PrefixTree(values[order], np.r_[at, len(values)], sizes[members])
    waiting = np.ones(len(members), bool)
    for seed in range(len(members)):
        todo = [seed] if waiting[seed] else []
        if todo:
            waiting[seed] = False
            tree.remove(seed)
        while todo and tree.left[0]:
            for y in tree.similar(todo.pop(), percent):
                waiting[y] = False
                tree.remove(y)
                component[members[y]] = members[seed]
                todo.append(y)
    return component


def _block_links(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("doc_id")
    ids = rows["doc_id"].to_numpy()
    first = linked([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()],
                   rows["n"].to_numpy())
    use = first != np.arange(len(ids))
    return pa.table({"doc_id": ids[use], "with_id": ids[first[use]]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Set size and component of every document: ``doc_id, n_shingles, component_id``."""
    sizes = settled(set_sizes(docs))
    total = sizes.agg(F.sum("n_low")).first()[0] or 0
    common = _common_shingles(docs, total).withColumnRenamed("unit", "f1")
    groups = settled(sizes.where("n > 0").groupBy("f1", "f2", "n", "n_low").agg(
        F.min("doc_id").alias("first_id")))
    spare = F.floor((100 - PERCENT) * F.col("n") / 100)
    hopeful = groups.join(common, "f1", "left").where(
        F.coalesce("found", F.lit(0)) >= F.col("n_low") - spare).select(
        F.col("first_id").alias("doc_id"))
    packs = settled(_packed_sets(docs.select("doc_id", "text").join(hopeful, "doc_id")))
    candidates = packs.agg(F.sum(F.length("shingles"))).first()[0] or 0
    sets = settled(_starts(packs, PERCENT, buckets_for(candidates // 8)))

    starts = sets.select("doc_id", F.explode("first").alias("shingle"))
    lead = starts.groupBy("shingle").agg(
        F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    blocks = components(starts.join(lead, "shingle").select("doc_id", "lead").distinct())
    in_blocks = blocks.select(F.col("id").alias("doc_id"), F.col("component").alias("block"))
    in_blocks = settled(in_blocks.unionByName(
        in_blocks.select(F.col("block").alias("doc_id"), "block").distinct()))
    members = sets.select("doc_id", "n", "shingles").join(in_blocks, "doc_id")
    chunks = members.groupBy("block").agg(
        F.ceil(F.sum(F.length("shingles")) / (8 * CHUNK_SHINGLES)).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    met = members.join(chunks, "block").withColumn("chunk", chunk).withColumn(
        "other", F.explode(F.expr("sequence(0, chunks - 1)")))
    links = met.groupBy("block", F.least("chunk", "other"), F.greatest("chunk", "other")).applyInArrow(
        _block_links, "doc_id long, with_id long")

    of_group = components(links).select(F.col("id").alias("first_id"), "component")
    of_set = groups.join(of_group, "first_id", "left").select(
        "f1", "f2", "n", F.coalesce("component", "first_id").alias("component"))
    return sizes.join(of_set, ["f1", "f2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_one_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)
