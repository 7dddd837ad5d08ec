"""Near-duplicate documents by SetSketch registers of their word shingles.

Each register holds the smallest of the random, exponentially distributed values
that a set's shingles get, on a logarithmic scale cut to two bytes. Registers of
two sets merge by their maximum into those of the union, and the more of them are
equal, the more similar are the sets.

Documents with equal sets are one node from the start. Registers are taken in
bands, and nodes with an equal band meet. For 25 bands of 5 registers, two sets
with a similarity of 85 % miss each other once in two million times, more similar
ones even less. From equal, larger and smaller registers and the known sizes of
two sets follows the likeliest similarity. Pairs that it leaves possible are
confirmed on the full sets, unless others have linked them already.

Nodes that meet are compared in blocks of bounded size; only the links that join
groups leave a task, never all pairs.

Null and empty texts have no shingles and link with nothing. A text of fewer words
than a shingle is one shingle. Rows count one by one, also with equal ids; those
without id are compared like others but never name a group, unless all its rows
lack an id: then the group has no name, and all are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertally.llm.components import components
from covertally.llm.jaccard_join import shingle_sets
from covertally.llm.spark_io import checkpointed, small_or_shuffled, stored
from covertally.llm.tokens import mix, slices

SIZE, PERCENT = 3, 85
BANDS, ROWS = 25, 5
#: Base of the logarithmic scale, rate of the exponential values, largest register.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
#: Shingles of the sets that one task compares at a time.
BLOCK = 1_000_000
#: Standard errors by which an estimate may fall short of the wanted similarity.
MARGIN = 4.0

_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers, one line for each set; those of an empty set are 0."""
    out = np.zeros((len(first) - 1, len(_FACTORS)), dtype=np.uint16)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return out
    value = np.empty_like(hashes)
    least = np.empty((len(_FACTORS), len(filled)), dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        np.multiply(hashes, factor, out=value)
        np.minimum.reduceat(value, first[filled], out=least[k])
    uniform = ((least >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
    exponential = -np.log1p(-uniform) / RATE
    out[filled] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).T
    return out


def likeliest_similarity(n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray, size: int) -> np.ndarray:
    """Jaccard similarity with the highest likelihood, from set sizes and the registers of a above and below those of b."""
    a, b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    low, high = np.zeros(len(a)), np.minimum(a / b, b / a)
    scale = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * scale) / np.log(BASE)
    slope = lambda x: scale / (1 - x * scale) / np.log(BASE)
    for _ in range(16):
        middle = (low + high) / 2
        more, less = np.maximum(a - b * middle, 1e-12), np.maximum(b - a * middle, 1e-12)
        up = (size - above - below) * (b * slope(more) + a * slope(less)) / np.maximum(1 - chance(more) - chance(less), 1e-12)
        rising = up > above * b * slope(more) / chance(more) + below * a * slope(less) / chance(less)
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def _describe(size: int):
    """Number of shingles, two checksums and the registers of each document's set, and a hash of its text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, first = shingle_sets(part, size)
                sums = []
                for values in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D))):
                    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
                    sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
                sketch = registers(hashes, first)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * len(_FACTORS)), len(sketch), [None, pa.py_buffer(sketch)])
                rows = [batch.column(c).slice(part.first, part.rows) for c in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(np.diff(first)), *sums, packed.cast(pa.binary())],
                                                 ["doc_id", "text_hash", "n", "one", "two", "sketch"])

    return describe


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, len(_FACTORS))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketch = _sketches(batch.column("sketch")).astype(np.uint64).reshape(-1, BANDS, ROWS)
        key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), sketch.shape[:2])
        for k in range(ROWS):
            key = mix(key + (sketch[:, :, k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        node = np.repeat(batch.column("node").to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(key).reshape(-1).view(np.int64)), pa.array(node)], ["band", "node"])


def similar_pairs(sets: list[np.ndarray], sketch: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets; with two sides, those between the sides only."""
    n, size = np.array([len(s) for s in sets], dtype=np.int64), sketch.shape[1]
    least = percent / 100 - MARGIN * (percent / 100 * (1 - percent / 100) / size) ** 0.5
    distinct, elements = np.unique(np.concatenate(sets), return_inverse=True)
    first, member = np.cumsum(n) - n, np.zeros(len(distinct), dtype=bool)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        near = i + 1 + np.flatnonzero(
            (group[rest] != group[i]) & (100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i]))
            & ((side[rest] != side[i]) | (side[i] == 0)))
        near = near[np.count_nonzero(sketch[near] == sketch[i], axis=1) >= (least - 0.05) * size]
        above, below = (np.count_nonzero(x(sketch[i], sketch[near]), axis=1) for x in (np.greater, np.less))
        near = near[likeliest_similarity(n[i], n[near], above, below, size) >= least]
        if not len(near):
            continue
        own = elements[first[i] : first[i] + n[i]]
        member[own] = True
        # A look at all sets at once is cheaper than one at each of many.
        common = np.add.reduceat(member[elements[first[near[0]] :]], first[near[0] :] - first[near[0]], dtype=np.int64)[near - near[0]]
        member[own] = False
        for j in near[100 * common >= percent * (n[i] + n[near] - common)].tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def _compare(size: int, percent: int):
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("first", "ascending")])
        first, node, side = (block.column(c).to_numpy() for c in ("first", "node", "side"))
        sketch, sets = _sketches(block.column("sketch")), []
        for part in slices(block.column("text")):
            hashes, begin = shingle_sets(part, size)
            sets += [hashes[a:b] for a, b in pairwise(begin)]
        links = []
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(first)]):
            links += [(node[a + i], node[a + j]) for i, j in similar_pairs(sets[a:b], sketch[a:b], side[a:b], percent)]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return compare


def _blocks(met: DataFrame) -> DataFrame:
    """(block, first, node, side): nodes that met the same first one, in blocks of about BLOCK shingles.

    Small companies share a block. The sets of a large one are dealt into parts, and every two parts make a block.
    """
    total = met.groupBy("first").agg(F.sum("n").alias("total"))
    packs = 1 + (total.agg(F.sum("total")).first()[0] or 0) // BLOCK
    rows = met.join(total.withColumn("parts", F.ceil(F.col("total") / BLOCK)), "first")
    key = lambda company, low, high: F.struct(company.alias("company"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    small = rows.where("parts = 1").select(
        key(F.pmod(F.xxhash64("first"), F.lit(packs)), F.lit(-1), F.lit(-1)).alias("block"), "first", "node", F.lit(0).alias("side"))
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.col("other")
    large = rows.where("parts > 1").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    side = F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2)
    return small.union(large.select(key(F.col("first"), F.least("own", "other"), F.greatest("own", "other")).alias("block"), "first", "node", side))


def near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups joined by links of at least `percent` Jaccard similarity."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    described = stored(texts.mapInArrow(
        _describe(size), "doc_id long, text_hash long, n long, one long, two long, sketch binary"))
    equal = ["n", "one", "two"]
    nodes = described.where("n > 0").groupBy(*equal).agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("sketch").alias("sketch"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))
    banded = nodes.select("node", "sketch").mapInArrow(_bands, "band long, node long")
    company = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.bit_xor(F.xxhash64("node")).alias("who"))
    # Bands with the same nodes ask for the same comparisons; one of them is enough.
    company = checkpointed(company.where("first < last").groupBy("first", "last", "who").agg(F.min("band").alias("band")).select("band", "first"))
    met = banded.join(small_or_shuffled(company), "band").select("first", "node").distinct()
    for _ in range(2):
        # Companies whose first nodes meet have much the same members; they are taken as one.
        met = checkpointed(met)
        lower = met.groupBy(F.col("node").alias("first")).agg(F.min("first").alias("lower"))
        met = met.join(lower, "first").select(F.col("lower").alias("first"), "node").distinct()
    met = checkpointed(met.join(nodes.select("node", "n"), "node"))
    sample = nodes.join(met.select("node").distinct(), "node", "left_semi").select(
        "node", "sketch", F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_hash").alias("text_hash"))
    sample = small_or_shuffled(checkpointed(sample), 200_000)
    same = F.col("t.text_hash").eqNullSafe(F.col("s.text_hash")) & F.col("t.doc_id").eqNullSafe(F.col("s.doc_id"))
    compared = stored(texts.alias("t").join(sample.alias("s"), same).select("node", "sketch", "text").dropDuplicates(["node"]))
    links = checkpointed(_blocks(met).join(compared, "node").groupBy("block").applyInArrow(_compare(size, percent), "a long, b long"))
    grouped = nodes.select(*equal, "node", "least").join(components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select(*equal, "component_id")
    rows = described.select("doc_id", *equal).join(named, equal, "left")
    group = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"),
                       F.coalesce(F.col("doc_id") == group, group.isNull()).alias("kept"))
