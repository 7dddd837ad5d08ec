"""Mine hard negatives: rows that score high against an anchor although their label differs.

A score is the exact inner product of two integer vectors. It is looked up and
not multiplied out. For every eight dimensions of an anchor, a table holds the
sum of each subset of its eight components. The same dimensions of a candidate,
cut into bit planes, give one byte a plane, and that byte names the subset whose
sum the plane adds. Looked-up sums are added over the groups of dimensions and
shifted from plane to plane.

Anchors are taken in batches of bounded size, which are sent to all executors;
every batch meets every row. Each task keeps only the best rows of each anchor,
so no pairs are written out.

Rows without id, label or vector, or with a component that is null or not finite,
take no part. Missing dimensions count as zero. Rows with the same id count as
one, the one with the smallest label and vector. Components beyond +-2**20 count
as that, so that scores stay exact up to 1,000 dimensions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covertally.llm.spark_io import checkpoint_folder, checkpointed, small_or_shuffled

#: Every row whose id is divisible by this is an anchor.
ANCHOR_EVERY = 100
POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most these percentages of the positive's score.
LOW, HIGH = 30, 90
#: Anchors that are sent to all executors at a time.
BATCH = 8192
#: Anchors and rows scored together, so that tables and sums stay in the processor's cache.
TILE, ROWS = 64, 2048
#: Components are multiplied by this and rounded down.
SCALE = 256
LARGEST = 1 << 28

_NONE = np.iinfo(np.int64).min


@dataclass
class Vectors:
    """Rows in order of id: integer vectors, one line each."""

    id: np.ndarray
    label: np.ndarray
    values: np.ndarray


def vectors(rows: pa.RecordBatch | pa.Table, dims: int | None = None) -> Vectors:
    """Usable rows of (id, label, vector), cut or filled with zeros to `dims` dimensions."""
    column = rows.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    for name in ("id", "label"):
        usable &= np.asarray(rows.column(name).is_valid())
    at = np.flatnonzero(usable)
    column = column.take(pa.array(at))
    size = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(at)), size)
    finite = np.bincount(row[~np.isfinite(flat)], minlength=len(at)) == 0
    dims = int(size.max(initial=0)) if dims is None else dims
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    take = finite[row] & (place < dims)
    values = np.zeros((len(at), dims), dtype=np.int64)
    values[row[take], place[take]] = np.clip(np.floor(SCALE * flat[take]), -LARGEST, LARGEST - 1)
    ids = np.asarray(rows.column("id"))[at].astype(np.int64)
    order = np.flatnonzero(finite)[np.argsort(ids[finite], kind="stable")]
    return Vectors(ids[order], np.asarray(rows.column("label"))[at][order].astype(np.int64), values[order])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes (plane, group of eight dimensions, row) of two's complement numbers, the plane of signs first."""
    bits = max(int(values.max(initial=0)), -1 - int(values.min(initial=0))).bit_length() + 1
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    return np.stack([np.packbits((padded >> plane & 1).astype(bool), axis=1, bitorder="little").T
                     for plane in range(bits - 1, -1, -1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group of eight dimensions, subset, anchor): sum of the anchor's components in the subset."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=np.int64)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """(row, anchor): exact inner products, by one look-up a plane and group."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    found = np.empty_like(total)
    for plane, groups in enumerate(planes):
        total <<= 1
        for group, subsets in enumerate(groups):
            np.take(sums[group], subsets, axis=0, out=found, mode="clip")
            total += found
        if not plane:
            np.negative(total, out=total)  # the plane of signs counts against the others
    return total


def _tables(anchors: np.ndarray, largest: int) -> np.ndarray:
    """Subset sums as 32-bit numbers where all scores fit."""
    fits = 4 * largest * int(np.abs(anchors).sum(axis=1).max(initial=0)) < 1 << 31
    return subset_sums(anchors).astype(np.int32 if fits else np.int64)


def _merge(best: tuple[np.ndarray, np.ndarray], more: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of two lists for each line, ties by smaller id."""
    score, ids = (np.concatenate(pair, axis=1) for pair in zip(best, more, strict=True))
    order = np.lexsort((ids, -1 - score), axis=1)[:, : best[0].shape[1]]  # -1 - x never overflows
    return np.take_along_axis(score, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _empty(lines: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full((lines, places), _NONE), np.zeros((lines, places), dtype=np.int64)


def _best(score: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """For each column, the first `places` of the scores from low to high; rows are in order of id."""
    order = np.argsort(-score, axis=0, kind="stable")
    above = (score > high).sum(axis=0)
    at = above + np.arange(places)[:, None]
    row = np.take_along_axis(order, np.minimum(at, len(ids) - 1), axis=0)
    found = np.take_along_axis(score, row, axis=0).astype(np.int64)
    found[(at >= len(ids)) | (found < low)] = _NONE
    return found.T, ids[row].T


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[Vectors]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            block = vectors(batch.slice(first, ROWS), dims)
            if len(block.id):
                yield block


def _rows(best: tuple[np.ndarray, np.ndarray], names: list[str], lines: list[np.ndarray]) -> pa.RecordBatch:
    line, place = np.nonzero(best[0] != _NONE)
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (*(x[line] for x in lines), best[0][line, place], best[1][line, place])], [*names, "score", "id"])


def _positives(anchors: Vectors, places: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor's best other rows of its own label."""
    best = _empty(len(anchors.id), places)
    for block in _blocks(batches, anchors.values.shape[1]):
        for label in np.intersect1d(block.label, anchors.label):
            mine = block.label == label
            ids, planes, largest = block.id[mine], bit_planes(block.values[mine]), int(np.abs(block.values).max())
            owners = np.flatnonzero(anchors.label == label)
            for first in range(0, len(owners), TILE):
                tile = owners[first : first + TILE]
                score = scores(planes, _tables(anchors.values[tile], largest)).astype(np.int64)
                score[ids[:, None] == anchors.id[tile]] = _NONE + 1
                more = _best(score, ids, np.full(len(tile), _NONE + 2), np.full(len(tile), -_NONE - 1), places)
                best[0][tile], best[1][tile] = _merge((best[0][tile], best[1][tile]), more)
    yield _rows(best, ["anchor"], [anchors.id])


def _negatives(anchors: Vectors, positive: tuple[np.ndarray, np.ndarray], places: int, low: int, high: int,
               batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each anchor and positive, the best rows of other labels within the wanted share of the positive's score."""
    lines, ranks = positive[0].shape
    best = [_empty(lines, places) for _ in range(ranks)]
    known = np.where(positive[0] == _NONE, -1, positive[0])  # no row fits a negative score
    least, most = -(-low * known // 100), high * known // 100
    for block in _blocks(batches, anchors.values.shape[1]):
        planes, largest = bit_planes(block.values), int(np.abs(block.values).max(initial=0))
        for first in range(0, lines, TILE):
            tile = slice(first, first + TILE)
            score = scores(planes, _tables(anchors.values[tile], largest))
            score[block.label[:, None] == anchors.label[tile]] = np.iinfo(score.dtype).min + 1
            for rank in range(ranks):
                more = _best(score, block.id, least[tile, rank], most[tile, rank], places)
                best[rank][0][tile], best[rank][1][tile] = _merge((best[rank][0][tile], best[rank][1][tile]), more)
    for rank in range(ranks):
        yield _rows(best[rank], ["anchor", "positive", "positive_score"], [anchors.id, positive[1][:, rank], positive[0][:, rank]])


def _first(rows: DataFrame, keys: list[str], places: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)


def _one_per_id(rows: DataFrame) -> DataFrame:
    """Rows with different ids; only rows whose id is repeated are moved."""
    repeated = checkpointed(rows.groupBy("id").count().where("count > 1").select("id"))
    if repeated.isEmpty():
        return rows
    repeated = small_or_shuffled(repeated)
    single = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.join(repeated, "id", "left_anti").union(single.select("id", "row.label", "row.vector"))


def hard_negatives(rows: DataFrame, every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, batch: int = BATCH) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows of (vec_id, label, embedding)."""
    spark = rows.sparkSession
    usable = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         F.col("embedding").cast("array<double>").alias("vector")).where(
        "id is not null and label is not null and vector is not null")
    usable = _one_per_id(usable)
    chosen = usable.where(F.col("id") % every == 0)
    batches = max(1, -(-chosen.count() // batch))
    path = f"{checkpoint_folder(spark)}/hard-negatives-{uuid.uuid4().hex}"
    for number in range(batches):
        anchors = vectors(chosen.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).toArrow())
        sent = spark.sparkContext.broadcast(anchors)
        found = usable.mapInArrow(lambda b, sent=sent: _positives(sent.value, positives, b), "anchor long, score long, id long")
        positive = _lists(anchors, _first(found, ["anchor"], positives).toArrow(), positives)
        known = spark.sparkContext.broadcast(positive)
        rows = usable.mapInArrow(lambda b, sent=sent, known=known: _negatives(sent.value, known.value, negatives, low, high, b),
                                 "anchor long, positive long, positive_score long, score long, id long")
        _first(rows, ["anchor", "positive"], negatives).select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _lists(anchors: Vectors, found: pa.Table, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each anchor's positives, in the order of the anchors."""
    score, ids = _empty(len(anchors.id), places)
    line, rank = np.searchsorted(anchors.id, found.column("anchor").to_numpy()), found.column("rank").to_numpy() - 1
    score[line, rank], ids[line, rank] = found.column("score").to_numpy(), found.column("id").to_numpy()
    return score, ids
