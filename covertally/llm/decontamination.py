"""Find and remove passages of benchmark items in training text.

Benchmark texts are cut into windows of consecutive words, normalised and put
into a hash set that every executor holds. Each training text is scanned once:
a rolling window hash that is in the set is compared word by word, and the
words of true matches are marked. Documents can then be dropped, or only the
marked spans cut out.

The set is broadcast only up to `WINDOWS_AT_ONCE` windows. A larger benchmark is
cut into several sets, and the scans run one after the other, each adding to
the marks of the one before.

Null texts have no words. Items without words match nothing. Repeated items
count by their distinct ids. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertally.llm.tokens import ALPHANUMERIC, shingles, slices, words

WINDOW = 13
WINDOWS_AT_ONCE = 2_000_000
FOUND = "struct<n_words:bigint,hits:array<int>,items:array<string>>"
_GAP = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _normal(text: bytes) -> bytes:
    return _GAP.sub(b" ", text.lower()).strip()


def windows(items: DataFrame, item_id: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per window and item: its words joined by blanks, their number, the item's id as text."""
    lowered = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    cut = F.split(F.trim(F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), " ")
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), cut.alias("w"))
    rows = rows.where("size(w) > 1 or w[0] != ''").withColumn("n", F.least(F.size("w"), F.lit(size)))
    return rows.select("item", "n", F.explode(F.expr(
        "transform(sequence(0, size(w) - n), i -> array_join(slice(w, i + 1, n), ' '))")).alias("window")).distinct()


class _WindowSet:
    """Hash set of windows, by their number of words."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, list[str]] = defaultdict(list)
        by_size = defaultdict(list)
        for row in rows:
            key = row["window"].encode()
            if key not in self.items:
                by_size[row["n"]].append(key)
            self.items[key].append(row["item"])
        self.sizes = {}
        for n, keys in by_size.items():
            part = next(slices(pa.array(keys, pa.binary()), 1 << 62))
            hashes = np.sort(shingles(words(part, ALPHANUMERIC), n)[1])
            seen = np.zeros(1 << 22, dtype=bool)
            seen[hashes >> np.uint64(42)] = True
            self.sizes[n] = (hashes, seen)

    def candidates(self, hashes: np.ndarray, n: int) -> np.ndarray:
        known, seen = self.sizes[n]
        maybe = np.flatnonzero(seen[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        return maybe[known[at] == hashes[maybe]]


def _scan(text: pa.Array, earlier: pa.Array | None, known: _WindowSet) -> pa.Array:
    """Number of words, positions of hit words and items found, for each text."""
    n_words, hits, items = [], [], []
    for part in slices(text):
        found = words(part, ALPHANUMERIC)
        counts = np.bincount(found.row, minlength=part.rows)
        first = np.concatenate(([0], np.cumsum(counts)))
        marks: dict[int, set[int]] = defaultdict(set)
        names: dict[int, set[str]] = defaultdict(set)
        for n in known.sizes:
            at, hashes = shingles(found, n)
            for w in at[known.candidates(hashes, n)].tolist():
                owners = known.items.get(_normal(part.data[found.start[w] : found.end[w + n - 1]].tobytes()))
                if owners:
                    row = int(found.row[w])
                    marks[row].update(range(w - first[row], w - first[row] + n))
                    names[row].update(owners)
        n_words.extend(counts.tolist())
        hits.extend(sorted(marks.get(r, ())) for r in range(part.rows))
        items.extend(sorted(names.get(r, ())) for r in range(part.rows))
    if earlier is not None:
        for i, before in enumerate(earlier.to_pylist()):
            hits[i] = sorted({*hits[i], *before["hits"]})
            items[i] = sorted({*items[i], *before["items"]})
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
        ["n_words", "hits", "items"])


def contamination(items: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text",
                  size: int = WINDOW, at_once: int = WINDOWS_AT_ONCE) -> Column:
    """Column for documents: words, positions of words inside benchmark windows, ids of the items found."""
    context = items.sparkSession.sparkContext
    rows = windows(items, item_id, item_text, size)
    parts = max(1, -(-rows.count() // at_once))
    found = None
    for part in range(parts):
        chosen = rows if parts == 1 else rows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        known = context.broadcast(_WindowSet(chosen.collect()))
        if found is None:
            first = F.arrow_udf(_first_scan(known), FOUND)
            found = first(text)
        else:
            found = F.arrow_udf(_next_scan(known), FOUND)(text, found)
    return found


def _first_scan(known):
    def scan(text: pa.Array) -> pa.Array:
        return _scan(text, None, known.value)
    return scan


def _next_scan(known):
    def scan(text: pa.Array, earlier: pa.Array) -> pa.Array:
        return _scan(text, earlier, known.value)
    return scan


def is_contaminated(found: Column, percent: int = 5) -> Column:
    """True if at least one word, and at least `percent` of all words, lie in benchmark windows."""
    n_hit = F.size(found["hits"])
    return (n_hit > 0) & (100 * n_hit >= percent * found["n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", percent: int = 5) -> DataFrame:
    """Documents that are not contaminated, with their columns unchanged."""
    return docs.where(~is_contaminated(contamination(items, F.col(text)), percent))


def cut_spans(text: Column, found: Column) -> Column:
    """The text without the words that lie in benchmark windows; each cut run leaves one blank."""

    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        marks = [x["hits"] if x else [] for x in found.to_pylist()]
        for part in slices(text):
            where = words(part, ALPHANUMERIC)
            first = np.searchsorted(where.row, np.arange(part.rows))
            for row in range(part.rows):
                hit = np.asarray(marks[part.first + row], dtype=np.int64) + first[row]
                body, at = part.text(row), 0
                kept = []
                for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1) if len(hit) else []:
                    kept.append(body[at : where.start[run[0]] - part.offsets[row]])
                    at = int(where.end[run[-1]] - part.offsets[row])
                out.append(b" ".join([*(k.rstrip() for k in kept), body[at:].lstrip() if kept else body]).decode())
        return pa.array(out, pa.string())

    return F.when(text.isNotNull(), F.arrow_udf(cut, "string")(text, found))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found with a digest of their ids, and the verdict."""
    found = docs.select("doc_id", contamination(items, F.col("text")).alias("f"))
    return found.select(
        "doc_id", F.col("f.n_words").alias("n_words"), F.size("f.hits").cast("long").alias("n_hit"),
        F.size("f.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("f.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("f")).alias("contaminated"))
