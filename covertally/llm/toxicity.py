"""Score toxicity after undoing disguised spelling.

Writers hide insults as "1d10t", "l o s e r" or "sooo". Each disguised token is a
lattice: a digit or symbol may stand for letters, blanks inside a spelled-out word
and extra repeats may vanish. A Viterbi search picks the likeliest letters under
a character model counted over the whole corpus. Texts are then scored by their
most telling word or word beginning: the share of documents with it that are toxic,
lowered where few documents have it.

Plain words have a single path and skip the search. Null and empty texts, and
texts without telling words, score just below the base rate. Rows without a label
do not train. The model sent to executors holds at most `MAX_TERMS` terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertally.llm.spark_io import checkpointed
from covertally.llm.tokens import Slice, mix, running_hash, slices, words

MAX_TERMS = 200_000
#: Labelled documents used for the rates of terms; the letter model uses all documents.
MOST_LABELS = 200_000
#: Standard errors by which the rate of a term is lowered.
DOUBT = 4.0
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
#: Letters that a digit or symbol can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h", "%": "x"}
#: Costs, in nats, of reading a sign as a letter, of dropping one that could be a letter, and of
#: dropping a doubled or keeping a tripled letter.
SWAP, DROP_LOOKALIKE, STRETCH = 1.0, 5.0, 2.5

#: Bytes of plain words: ASCII letters and everything beyond ASCII.
PLAIN = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_EDGE = b".,;:?!\"'()[]{}<>*#%&|~^_=/\\+-`"
_DISGUISED = re.compile(rb"[a-z@$0-9!|+(*#%._-]*[a-z@$!|+(*#%._-][a-z@$0-9!|+(*#%._-]*")
_SPELLED = re.compile(rb"(?<![^\x20\x09-\x0d])(?:[a-z0-9@$!][ .\-_]){2,}[a-z0-9@$!](?![^\x20\x09-\x0d.,;:?!])", re.I)
_DOUBLE = re.compile(rb"([a-z])\1")


def _letters() -> np.ndarray:
    """Alphabet places 1 to 26 of bytes; 0 for all others, which end a word."""
    table = np.zeros(256, dtype=np.int64)
    for i, c in enumerate(ALPHABET):
        table[ord(c)] = table[ord(c.upper())] = i + 1
    return table


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log chance of each letter after the two before it, from counts over all documents."""
    table = _letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                code = np.concatenate(([0, 0], table[part.data], [0]))
                total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    counts = np.full(27**3, 0.1)
    for row in docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row["code"]] += row["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised lower-case token."""
    # State: the last two letters; 0 is the start of the word.
    best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    before, run = "", 0
    for c in token:
        run = run + 1 if c == before else 0
        if c in ALPHABET:
            # Doubled letters are common; a third one in a row is stretching.
            options = [(ALPHABET.index(c) + 1, STRETCH if run > 1 else 0.0)]
            drop = (None, STRETCH, 0.0)[min(run, 2)]
        else:
            options = [(ALPHABET.index(x) + 1, SWAP) for x in LOOKALIKES.get(c, "")]
            drop = DROP_LOOKALIKE if options and not run else 0.0
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in best.items():
            steps = [((b, letter), cost + extra - model[a, b, letter], text + ALPHABET[letter - 1])
                     for letter, extra in options]
            if drop is not None:
                # A dropped character saves a letter, so it pays for one of average surprise.
                steps.append(((a, b), cost + drop + 2.0, text))
            for state, total, spelled in steps:
                if state not in after or total < after[state][0]:
                    after[state] = (total, spelled)
        best, before = after, c
    return min((cost - model[a, b, 0], text) for (a, b), (cost, text) in best.items())[1]


class _Restorer:
    """Restores the disguised tokens of a text column; remembers what it has seen."""

    def __init__(self, model: np.ndarray) -> None:
        self.model, self.seen = model, {}

    def _restore(self, token: bytes) -> bytes:
        token = token.lower()
        if token not in self.seen:
            if len(self.seen) > 200_000:
                self.seen.clear()
            self.seen[token] = restore(token.decode("ascii"), self.model).encode()
        return self.seen[token]

    def extra_words(self, part: Slice) -> Slice:
        """Restored words of every row, as a text column of its own."""
        found = words(part)
        odd = np.zeros(len(part.data) + 1, dtype=np.int64)
        np.cumsum(~PLAIN[part.data], out=odd[1:])
        # Words with a digit or symbol inside, apart from marks at their edges, are candidates.
        start, end = found.start.copy(), found.end.copy()
        edge = np.zeros(257, dtype=bool)
        edge[list(_EDGE)] = True
        data = np.append(part.data, 0)
        # Marks at the edges may be letters too ("!diot"), so such words are also read with them.
        mark = edge.copy()
        mark[[ord(c) for c in LOOKALIKES]] = False
        outer, outer_end = start.copy(), end.copy()
        for _ in range(4):
            outer += mark[data[outer]] & (outer < outer_end)
            outer_end -= mark[data[outer_end - 1]] & (outer_end > outer)
        for _ in range(4):
            start += edge[data[start]] & (start < end)
            end -= edge[data[end - 1]] & (end > start)
        inside = (odd[end] - odd[start] > 0) & (end - start > 2)
        out: list[list[bytes]] = [[] for _ in range(part.rows)]
        for i in np.flatnonzero(inside).tolist():
            token = part.data[start[i] : end[i]].tobytes().lower()
            if _DISGUISED.fullmatch(token):
                out[found.row[i]].append(self._restore(token))
        for i in np.flatnonzero(((outer < start) | (outer_end > end)) & (end > start)).tolist():
            for a in range(outer[i], start[i] + 1):
                for b in {int(end[i]), int(outer_end[i])}:
                    token = part.data[a:b].tobytes().lower()
                    if b - a > 2 and (a < start[i] or b > end[i]) and _DISGUISED.fullmatch(token):
                        out[found.row[i]].append(self._restore(token))
        lower = part.data | np.where((part.data >= 65) & (part.data <= 90), 32, 0).astype(np.uint8)
        same = (lower[1:] == lower[:-1]) & (lower[1:] >= 97) & (lower[1:] <= 122)
        for at in np.unique(np.searchsorted(found.start, np.flatnonzero(same), side="right") - 1).tolist():
            token = part.data[start[at] : end[at]].tobytes().lower()
            if _DOUBLE.search(token) and _DISGUISED.fullmatch(token):
                out[found.row[at]].append(self._restore(token))
        single = end - start == 1
        alone = np.flatnonzero(single[2:] & single[1:-1] & single[:-2])
        for row in np.unique(found.row[alone]).tolist():
            out[row].extend(self._restore(re.sub(rb"[ .\-_]", b"", m[0])) for m in _SPELLED.finditer(part.text(row)))
        return next(slices(pa.array([b" ".join(w) for w in out], pa.binary()), 1 << 62))


def terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word and of its first 4, 5 and 6 bytes; words hold letters only."""
    found = words(part, PLAIN)
    sums, inverse = running_hash(part.data)
    rows, hashes = [found.row], [found.hash]
    for size in (4, 5, 6):
        longer = np.flatnonzero(found.end - found.start > size)
        start = found.start[longer]
        rows.append(found.row[longer])
        hashes.append(mix((sums[start + size] - sums[start]) * inverse[start]))
    return np.concatenate(rows), np.concatenate(hashes)


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[first], hashes[first]


def _all_terms(part: Slice, restorer: _Restorer) -> tuple[np.ndarray, np.ndarray]:
    written, restored = terms(part), terms(restorer.extra_words(part))
    return np.concatenate((written[0], restored[0])), np.concatenate((written[1], restored[1]))


def _count_terms(model: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _Restorer(model.value)
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            toxic, clean = [], []
            for part in slices(batch.column("text"), 1 << 24):
                rows, hashes = _distinct(*_all_terms(part, restorer))
                is_toxic = label[part.first + rows] == 1
                toxic.append(hashes[is_toxic])
                clean.append(hashes[~is_toxic])
            for side, hashes in ((1, toxic), (0, clean)):
                term, n = np.unique(np.concatenate(hashes or [np.empty(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term.view(np.int64)), pa.array(n * side), pa.array(n * (1 - side))], ["term", "n1", "n0"])

    return count


@dataclass
class ToxicTerms:
    """Terms in order of their hash, their shrunk rates in toxic documents, and the base rate."""

    base: float
    hashes: np.ndarray
    rates: np.ndarray
    letters: np.ndarray

    def scores(self, text: pa.Array) -> pa.Array:
        restorer, seen = _Restorer(self.letters), np.zeros(1 << 22, dtype=bool)
        seen[self.hashes >> np.uint64(42)] = True
        out = []
        for part in slices(text):
            best = np.full(part.rows, self.base * 0.9)
            rows, hashes = _all_terms(part, restorer)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(42)])
            at = np.searchsorted(self.hashes, hashes[maybe])
            at = np.minimum(at, len(self.hashes) - 1)
            known = self.hashes[at] == hashes[maybe] if len(self.hashes) else np.zeros(0, dtype=bool)
            np.maximum.at(best, rows[maybe[known]], self.rates[at[known]])
            out.append(best)
        return pa.array(np.concatenate(out) if out else np.empty(0))


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> ToxicTerms:
    """Fit on documents whose `doc_id` has a `label` of 0 or 1; `most_labels` bounds the rows used, by hash."""
    labels = checkpointed(labels.where("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"]))
    share = min(1.0, most_labels / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    base = labels.agg(F.avg("label")).first()[0] or 0.0
    letters = letter_model(docs)
    known = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "label")
    model = docs.sparkSession.sparkContext.broadcast(letters)
    counts = known.mapInArrow(_count_terms(model), "term long, n1 long, n0 long").groupBy("term").agg(
        F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
    # The lower end of Wilson's interval: a term seen in few documents proves little.
    n, z2 = F.col("n1") + F.col("n0"), DOUBT**2
    rate = (F.col("n1") + z2 / 2 - DOUBT * F.sqrt(F.col("n1") * F.col("n0") / n + z2 / 4)) / (n + z2)
    rows = counts.where("n1 >= 3").select("term", rate.alias("rate")).where(F.col("rate") > 1.5 * base).orderBy(
        F.desc("rate"), "term").limit(MAX_TERMS).toPandas()
    hashes = rows["term"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return ToxicTerms(base, hashes[order], rows["rate"].to_numpy(dtype=float)[order], letters)


def toxicity(model: ToxicTerms, text: Column, spark: SparkSession) -> Column:
    known = spark.sparkContext.broadcast(model)
    return F.arrow_udf(_scorer(known), "double")(text)


def _scorer(known: Broadcast):
    def scores(text: pa.Array) -> pa.Array:
        return known.value.scores(text)

    return scores


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, never trains."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score and class of every document."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    score = toxicity(fit(docs, known), F.col("text"), docs.sparkSession)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
