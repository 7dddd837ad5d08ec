"""Remove byte strings that already occur in an earlier document, by suffix sorting.

A text loses every byte covered by a string of `LENGTH` bytes that also starts in
a document with a smaller id. The strings are compared in suffix order, where
equal beginnings are neighbours.

The order is built by grouping. Each suffix has a Lyndon prefix, which ends where
the next smaller suffix begins; these ends follow from pointers, right to left.
Groups of equal Lyndon prefixes, in order, are the suffix order but for the order
inside groups. One sweep emits that: taking suffixes smallest first, the suffixes
whose Lyndon prefix ends there are next in their groups. Nothing is renamed or
sorted again.

Only text that can match is sorted. Every string of `LENGTH` bytes has an anchor,
the `ANCHOR` bytes in it with the smallest hash, so equal strings have equal
anchors. The strings with the same anchor form a segment of text, known by a hash
of the anchor's surroundings (its context) and one of the whole segment. A filter
of bounded size holds the contexts that occur more than once; segments that it
rules out are never shuffled. The others are compared by context, and very
frequent contexts, which would fill a task, by an aggregation. Where all segments
of a context are equal, the earliest document is known without their text. Of
segments that differ within their context, one of each kind is cut out of the
texts and sorted. A context with very many different segments is sorted in
blocks, and the earliest documents of each string are then merged.

Null texts are empty. Rows with the same id count as one document: they take
nothing from each other, and each loses what earlier documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertally.llm.spark_io import checkpointed, small_or_shuffled, stored
from covertally.llm.tokens import Slice, mix, running_hash, slices

LENGTH = 50
ANCHOR = 12
#: Frequent contexts are sent to all executors up to this many.
BROADCAST_CONTEXTS = 1_500_000
#: The repeats of so many documents are sent to all executors, so that texts need not move.
BROADCAST_DOCUMENTS = 200_000
#: Segments given to one task at a time, on average.
BLOCK = 5_000
#: A context with more different segments than this is sorted in blocks.
VARIANTS = 1_000
#: Bytes of text whose contexts are compared by one task at a time.
BUCKET_BYTES = 1 << 25
#: The filter of repeated contexts has at most so many bits; past that it lets more segments through.
FILTER_BITS = 1 << 29
#: A context with more marks than this is frequent. A task gives it one for each of the first two segments, and for each `MARKED`th.
FREQUENT = 1_000
MARKED = 100

_PLACE_BITS = np.uint64(31)
_CONTEXT_BITS = 48
#: Context hashes, and segments, held by a task before it passes them on: sorting and packing takes several times their 8 and 48 bytes.
_HELD = 1 << 20
_HELD_SEGMENTS = 1 << 18
#: Bytes of text hashed at a time; each takes dozens of bytes of memory meanwhile.
_HASHED = 1 << 19


def suffix_order(texts: list[bytes]) -> list[tuple[int, int]]:
    """All non-empty suffixes of the texts, as (text, start), in lexicographic order."""
    prefixes: dict[bytes, list[int]] = {}
    ending: list[list[list[tuple[int, int, list[int]]]]] = []
    for which, text in enumerate(texts):
        n = len(text)
        smaller = [n] * (n + 1)
        ends: list[list[tuple[int, int, list[int]]]] = [[] for _ in range(n + 1)]
        for i in range(n - 1, -1, -1):
            j = i + 1
            while j < n and text[i:j] < text[j : smaller[j]]:
                j = smaller[j]
            smaller[i] = j
            group = prefixes.setdefault(text[i:j], [0, 0])
            group[0] += 1
            ends[j].append((which, i, group))
        ending.append(ends)
    place = 0
    for prefix in sorted(prefixes):
        group = prefixes[prefix]
        group[1] = place
        place += group[0]
    order: list[tuple[int, int]] = [(-1, -1)] * place
    for which, text in enumerate(texts):  # the empty suffixes come before all others
        for owner, start, group in ending[which][len(text)]:
            order[group[1]] = (owner, start)
            group[1] += 1
    for which, start in order:
        for owner, before, group in ending[which][start]:
            order[group[1]] = (owner, before)
            group[1] += 1
    return order


def earliest(segments: list[bytes], documents: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each string of `length` bytes in the segments, the smallest document that has it."""
    first = [np.full(len(s) - length + 1, d, dtype=np.int64) for s, d in zip(segments, documents, strict=True)]
    if len(segments) == 1:
        return first
    group: list[tuple[int, int]] = []
    last = b""

    def close() -> None:
        if len(group) > 1:
            least = min(documents[w] for w, _ in group)
            for w, at in group:
                first[w][at] = least

    for which, start in suffix_order(segments):
        text = segments[which]
        if start + length > len(text):
            continue
        here = text[start : start + length]
        if here != last:
            close()
            group, last = [], here
        group.append((which, start))
    close()
    return first


def _anchors(part: Slice, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts (first, last) with the same anchor, its place, and the running hash."""
    n, width = len(part.data), length - anchor + 1
    sums, inverse = running_hash(part.data, fold_case=False)
    none = np.empty(0, dtype=np.int64)
    if n < length:
        return none, none, none, sums, inverse
    grams = mix((sums[anchor:] - sums[:-anchor]) * inverse[: n - anchor + 1])
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    # Strings that cross from one text into the next do not count.
    valid = np.ones(len(place) + 1, dtype=bool)
    valid[-1] = False
    for edge in part.offsets[1:-1].tolist():
        valid[max(0, edge - length + 1) : edge] = False
    valid = valid[:-1]
    change = np.ones(len(place), dtype=bool)
    change[1:] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])
    change[part.offsets[1:-1][part.offsets[1:-1] < len(place)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(place)) - 1
    keep = valid[first]
    first, last = first[keep], last[keep]
    return first, last, place[first], sums, inverse


def _halves(part: Slice, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts (first, last) with a hash of text that all their strings share.

    Strings that have their anchor in the first half share the text from the anchor
    on; the others share the text up to its end. Both are much longer than the
    anchor, so few texts share them by chance. Last comes a hash of the whole run.
    """
    half = (length - anchor) // 2
    first, last, place, sums, inverse = _anchors(part, length, anchor)
    for side in (0, 1):
        a = np.maximum(first, place - half) if side == 0 else first
        b = last if side == 0 else np.minimum(last, place - half - 1)
        at = np.flatnonzero(a <= b)
        a, b, p = a[at], b[at], place[at]
        start, end = (p, p + length - half) if side == 0 else (p - half - 1, p + anchor)
        context = mix((sums[end] - sums[start]) * inverse[start] + np.uint64(side))
        yield a, b, (context >> np.uint64(64 - _CONTEXT_BITS)).view(np.int64), mix((sums[b + length] - sums[a]) * inverse[a]).view(np.int64)


def _bucket_width(buckets: int) -> int:
    return -(-(1 << _CONTEXT_BITS) // buckets)


def _contexts(length: int, anchor: int, buckets: int):
    """Context hashes in buckets by value, five bytes each: with 256 buckets or more, the rest is bucket and order."""
    width = _bucket_width(buckets)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(held))
        place = np.arange(len(values))
        begin = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        place -= np.repeat(begin, np.diff(np.append(begin, len(values))))
        values = values[(place < 2) | (place % MARKED == 0)]  # two of a kind tell that it is repeated
        bucket = values // width
        rest = (values - bucket * width).view(np.uint8).reshape(-1, 8)[:, :5]
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(values)]
        bodies = [rest[a:b].T.tobytes() for a, b in pairwise(cuts)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), pa.array(bodies, pa.binary())], ["bucket", "hashes"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column("text"), _HASHED):
                for _, _, context, _ in _halves(part, length, anchor):
                    held.append(context)
                    size += len(context)
                if size > _HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return rows


def _repeated(buckets: int, bits: int, frequent: int):
    def repeated(block: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, dtype=np.uint8).reshape(5, -1).T for x in block.column("hashes").to_pylist()]
        values = np.zeros((sum(map(len, parts)), 8), dtype=np.uint8)
        np.concatenate(parts, out=values[:, :5])
        values, marks = np.unique(values.view(np.int64).ravel(), return_counts=True)
        held = np.zeros(bits // buckets, dtype=bool)
        held[values[marks > 1] // ((1 << _CONTEXT_BITS) // bits)] = True
        bucket = block.column("bucket")[0].as_py()
        return pa.table({"bucket": [bucket], "held": [np.packbits(held, bitorder="little").tobytes()],
                         "frequent": [values[marks > frequent] + bucket * _bucket_width(buckets)]})

    return repeated


def repeated_contexts(texts: DataFrame, length: int, anchor: int, buckets: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A filter of `bits` bits, by the value of a context, that holds all contexts that occur at least twice; and the frequent ones."""
    hashes = texts.select("text").mapInArrow(_contexts(length, anchor, buckets), "bucket long, hashes binary")
    found = hashes.groupBy("bucket").applyInArrow(
        _repeated(buckets, bits, FREQUENT), "bucket long, held binary, frequent array<long>").collect()
    held = np.zeros((buckets, bits // buckets // 8), dtype=np.uint8)
    for row in found:
        held[row["bucket"]] = np.frombuffer(row["held"], dtype=np.uint8)
    return held.ravel(), np.array(sorted(c for row in found for c in row["frequent"]), dtype=np.int64)


_SEGMENT = ["context", "whole", "doc_id", "text_key", "start", "n"]


def _packed(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first: the high ones, often equal, then compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(parts: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, dtype=np.uint8).reshape(8, -1).T for x in parts.to_pylist()]).copy("C").view(np.int64).ravel()


def _segments(length: int, anchor: int, buckets: int, repeated):
    """Segments whose context the (broadcast) filter holds, packed by bucket; those of frequent contexts in buckets past the others."""

    def packed(held: list[tuple[np.ndarray, ...]], frequent: np.ndarray) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        bucket = columns[0] // _bucket_width(buckets)
        bucket[np.isin(columns[0], frequent)] = buckets + int(columns[2][0]) % buckets
        order = np.argsort(bucket, kind="stable")
        bucket, columns = bucket[order], [c[order] for c in columns]
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]])] + [pa.array([_packed(c[a:b]) for a, b in pairwise(cuts)], pa.binary()) for c in columns],
            ["bucket", *_SEGMENT])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, frequent = repeated.value
        width = (1 << _CONTEXT_BITS) // (len(bits) * 8)
        held, size = [], 0
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            for part in slices(batch.column("text"), _HASHED):
                for first, last, context, whole in _halves(part, length, anchor):
                    bit = context // width
                    at = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                    if not len(at):
                        continue
                    first, last = first[at], last[at]
                    row = np.searchsorted(part.offsets, first, side="right") - 1
                    held.append((context[at], whole[at], ids[part.first + row], keys[part.first + row],
                                 first - part.offsets[row], last - first + 1))
                    size += len(at)
                if size > _HELD_SEGMENTS:
                    yield packed(held, frequent)
                    held, size = [], 0
        if size:
            yield packed(held, frequent)

    return rows


def _compared(buckets: int):
    """Segments that an earlier document has too, or that differ within a context of several documents.

    Those of frequent contexts are passed on as they are, with null for `varied`."""

    def compared(block: pa.Table) -> pa.Table:
        columns = [_unpacked(block.column(c)) for c in _SEGMENT]
        if block.column("bucket")[0].as_py() >= buckets:
            varied = pa.nulls(len(columns[0]), pa.bool_())
        else:
            order = np.argsort(columns[0])
            context, whole, doc = (c[order] for c in columns[:3])
            begin = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
            size = np.diff(np.append(begin, len(context)))
            first, last = np.minimum.reduceat(doc, begin), np.maximum.reduceat(doc, begin)
            differ = np.repeat(np.minimum.reduceat(whole, begin) != np.maximum.reduceat(whole, begin), size)
            keep = np.repeat(first < last, size) & (differ | (doc > np.repeat(first, size)))
            columns, varied = [c[order[keep]] for c in columns], differ[keep]
            for c in columns[:2]:
                c[~varied] = 0  # not needed any more
        return pa.table([pa.array(c, t) for c, t in zip([*columns, varied], _COMPARED.types, strict=True)], schema=_COMPARED)

    return compared


_COMPARED = pa.schema([("context", pa.int64()), ("whole", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                       ("start", pa.int32()), ("n", pa.int32()), ("varied", pa.bool_())])


def shared_segments(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(context, whole, doc_id, text_key, start, n, varied): segments that may hold strings of an earlier document.

    Where `varied` is false, the whole segment is in an earlier document."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << (max(256, size // BUCKET_BYTES) - 1).bit_length()
    bits = max(8 * buckets, min(FILTER_BITS, 1 << (size // 4).bit_length()))
    repeated = texts.sparkSession.sparkContext.broadcast(repeated_contexts(texts, length, anchor, buckets, bits))
    packed = texts.select("doc_id", "text_key", "text").mapInArrow(
        _segments(length, anchor, buckets, repeated), "bucket long, " + ", ".join(f"{c} binary" for c in _SEGMENT))
    found = stored(packed.groupBy("bucket").applyInArrow(
        _compared(buckets), "context long, whole long, doc_id long, text_key long, start int, n int, varied boolean"))
    apart = found.where("varied is null").drop("varied")
    owners = apart.groupBy("context").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("whole") != F.max("whole")).alias("varied"))
    owners = small_or_shuffled(stored(owners.where("first < last").drop("last")), BROADCAST_CONTEXTS)
    frequent = apart.join(owners, "context").where("varied or first < doc_id").drop("first")
    return found.where("varied is not null").unionByName(frequent)


def _judge(length: int):
    """Earliest documents of the strings in each segment, as runs of strings with the same one.

    In contexts that are dealt to several blocks, each string is a run of its own and has a hash.
    """

    def judge(block: pa.Table) -> pa.Table:
        order = np.lexsort((block.column("whole").to_numpy(), block.column("context").to_numpy()))
        context, whole = (block.column(c).to_numpy()[order] for c in ("context", "whole"))
        # Repeated rows of the table give a segment more than once.
        new = np.append(True, (context[1:] != context[:-1]) | (whole[1:] != whole[:-1]))
        block, context, whole = block.take(pa.array(order[new])), context[new], whole[new]
        documents, segments = block.column("first_doc").to_pylist(), block.column("segment").to_pylist()
        dealt = block.column("dealt").to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(context)) + 1).tolist(), len(context)]
        out: list[tuple[int, int, int, int, int, int | None]] = []
        for a, b in pairwise(cuts):
            for row, first in enumerate(earliest(segments[a:b], documents[a:b], length), a):
                ends = np.arange(1, len(first) + 1) if dealt[row] else np.append(np.flatnonzero(np.diff(first)) + 1, len(first))
                begin = 0
                for end in ends.tolist():
                    text = segments[row][begin : begin + length]
                    string = int.from_bytes(blake2b(text, digest_size=8).digest(), signed=True) if dealt[row] else None
                    out.append((context[row], whole[row], begin, end, int(first[begin]), string))
                    begin = end
        columns = zip(*out, strict=True) if out else [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, _JUDGED.types, strict=True)], schema=_JUDGED)

    return judge


_JUDGED = pa.schema([("context", pa.int64()), ("whole", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()),
                     ("first", pa.int64()), ("string", pa.int64())])


def _earliest_of_varied(texts: DataFrame, varied: DataFrame, length: int) -> DataFrame:
    """(context, whole, begin, end, first): earliest documents of strings in segments that differ within their context."""
    kinds = varied.groupBy("context", "whole").agg(
        F.min("doc_id").alias("first_doc"), *[F.first(c).alias(c) for c in ("doc_id", "text_key", "start", "n")])
    pieces = kinds.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("context", "whole", "first_doc", "start", "n")).alias("pieces"))
    pieces = small_or_shuffled(stored(pieces), BROADCAST_DOCUMENTS)
    cut = F.transform("pieces", lambda p: F.struct(
        p["context"].alias("context"), p["whole"].alias("whole"), p["first_doc"].alias("first_doc"),
        F.substr(F.col("text").cast("binary"), p["start"] + 1, p["n"] + (length - 1)).alias("segment")))
    distinct = stored(texts.join(pieces, ["doc_id", "text_key"]).select(F.explode(cut).alias("piece")).select("piece.*"))
    many = distinct.groupBy("context").count().where(F.col("count") > VARIANTS).select("context", F.lit(True).alias("dealt"))
    rows = distinct.join(small_or_shuffled(checkpointed(many)), "context", "left").withColumn("dealt", F.coalesce("dealt", F.lit(False)))
    blocks = max(1, distinct.count() // BLOCK)
    block = F.pmod(F.when(F.col("dealt"), F.xxhash64("context", "whole")).otherwise(F.xxhash64("context")), F.lit(blocks))
    judged = stored(rows.groupBy(block.alias("block")).applyInArrow(
        _judge(length), "context long, whole long, begin int, end int, first long, string long"))
    columns = ["context", "whole", "begin", "end", "first"]
    parts = judged.where("string is not null")
    merged = parts.drop("first").join(parts.groupBy("context", "string").agg(F.min("first").alias("first")), ["context", "string"])
    return judged.where("string is null").select(columns).union(merged.select(columns))


def _covered(length: int):
    """Bytes covered by strings, as sorted runs (from, to) without overlaps; each input holds first start and end of starts."""

    def covered(runs: pa.Array) -> pa.Array:
        out = []
        for packed in runs.to_pylist():
            values = np.sort(np.asarray(packed, dtype=np.int64))
            begin, end = values >> 32, np.maximum.accumulate((values & 0xFFFFFFFF) + length - 1)
            new = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
            out.append(np.stack([begin[new], end[np.append(new[1:], len(end)) - 1]], axis=1).ravel())
        return pa.array(out, pa.list_(pa.int64()))

    return covered


def keyed(docs: DataFrame) -> DataFrame:
    """With text_key, which tells texts with the same id apart: 0 if no id is repeated, since hashes take much space."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return docs.withColumn("text_key", F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64("text"))


def repeated_bytes(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, text_key, covered): bytes under strings that an earlier document has too, as pairs (from, to); `docs` are keyed."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "text_key")
    here = shared_segments(texts, length, anchor)
    equal = here.where("not varied").select("doc_id", "text_key", "start", (F.col("start") + F.col("n")).alias("end"))
    varied = here.where("varied").drop("varied")
    judged = small_or_shuffled(stored(_earliest_of_varied(texts, varied, length)))
    unequal = varied.join(judged, ["context", "whole"]).where("first < doc_id").select(
        "doc_id", "text_key", (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end"))
    run = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    runs = equal.union(unequal).groupBy("doc_id", "text_key").agg(F.collect_list(run).alias("runs"))
    return runs.select("doc_id", "text_key", F.arrow_udf(_covered(length), "array<bigint>")("runs").alias("covered"))


def _cut(text: pa.Array, covered: pa.Array) -> pa.Array:
    kept, removed, spans = [], [], []
    for body, places in zip(text.cast(pa.large_binary()).to_pylist(), covered.to_pylist(), strict=True):
        body, places = body or b"", places or []
        edges = [0, *places, len(body)]
        kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        removed.append(len(body) - len(kept[-1]))
        spans.append(len(places) // 2)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
        ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, kept, n_removed, n_spans): the bytes that stay of every text, in order."""
    docs = keyed(docs.select("doc_id", "text"))
    covered = small_or_shuffled(stored(repeated_bytes(docs, length)), BROADCAST_DOCUMENTS)
    joined = docs.join(covered, ["doc_id", "text_key"], "left")
    cut = F.arrow_udf(_cut, "struct<kept:binary,n_removed:bigint,n_spans:bigint>")("text", "covered")
    return joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut.alias("cut")
                         ).select("doc_id", "n_bytes", "cut.*")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what stays."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
