"""Mix sources to target weights by fitting a subset of documents to each budget.

Targets share a total among sources by weight; no source may give more than
`max_copies` times its own size, and what it cannot give goes to the others. A
source gives whole copies of all its documents as far as they fit. The rest of
its budget is a subset-sum problem over document lengths: documents are counted
by exact length, every length gives its proportional share, with seeded rounding,
and a bounded-knapsack program finds counts per length for the last words. Which
documents of a length are taken depends only on a seeded hash of doc_id and source.

Only counts reach a single task: one row for each length of a source. Null
texts have size 0 and are never repeated beyond whole copies. Null sources form
a source of their own. Documents with equal ids and lengths are taken together.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertally.llm.spark_io import checkpointed, free_name, small_or_shuffled

#: What is left of a budget is filled exactly up to this many words; more is shared among all lengths again.
EXACT_WORDS = 1 << 16


def n_words(text: Column) -> Column:
    """Number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _knapsack(budget: int, counts: list[tuple[int, int]]) -> dict[int, int]:
    """How many documents to take of each length so that their sum comes closest to the budget from below."""
    reachable, steps = 1, []
    full = (1 << (budget + 1)) - 1
    for length, count in counts:
        left, bundle = min(count, budget // length), 1
        while left and not reachable >> budget & 1:
            take = min(bundle, left)
            steps.append((length, take, reachable))
            reachable |= reachable << (length * take) & full
            left, bundle = left - take, bundle * 2
    at, taken = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            taken[length] = taken.get(length, 0) + take
    return taken


def fit_budget(budget: int, counts: dict[int, int], start: float = 0.5) -> dict[int, int]:
    """Documents to take of each length: proportional shares first, then an exact fit of the remainder.

    Shares are rounded so that fractions carry over to the next length; `start`, from 0 to below 1,
    decides which lengths are rounded up.
    """
    total = sum(length * count for length, count in counts.items())
    if budget >= total:
        return dict(counts)
    taken, rest, last = {length: 0 for length in counts if length}, budget, -1
    while last < 0 or EXACT_WORDS < rest < last:
        last = rest
        spare = {length: counts[length] - n for length, n in sorted(taken.items()) if length <= rest and counts[length] > n}
        words = sum(length * n for length, n in spare.items())
        # Rounding errors, at most about two of the longest documents, stay inside what is left for the exact fit.
        share = max(rest - min(2 * max(spare, default=0), EXACT_WORDS // 2, rest // 2), 0) / max(words, 1)
        carry = start
        for length, n in spare.items():
            carry += n * min(share, 1.0)
            more = min(int(carry), n, rest // length)
            carry -= int(carry)
            taken[length] += more
            rest -= more * length
        if rest == last and rest > EXACT_WORDS and spare:
            taken[max(spare)] += 1
            rest -= max(spare)
    spare = [(length, counts[length] - n) for length, n in sorted(taken.items(), reverse=True)
             if length <= rest and counts[length] > n]
    for length, more in _knapsack(rest, spare).items():
        taken[length] += more
    return {length: count for length, count in taken.items() if count}


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Weights go round the sources in code point order, null last. Sources whose
    limit is reached first are filled; the others share what is left by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0.0)))
             / F.sum("weight").over(rest))
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("free", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
    rows = rows.withColumn("free", F.max("free").over(everything))
    return rows.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("free") * F.col("weight"), F.col("most"))).alias("target"))


def _quotas(seed: int):
    def quotas(lengths: pd.DataFrame) -> pd.DataFrame:
        first = lengths.iloc[0]
        size, target = int(first["source_size"]), float(first["target"])
        copies = int(target // size) if size else 0
        counts = dict(zip(lengths["size"].tolist(), lengths["n"].tolist(), strict=True))
        start = random.Random(f"{seed} {first['source']}").random()
        extra = fit_budget(round(target) - copies * size, counts, start) if size else {}
        return lengths.assign(copies=copies, extra=[extra.get(n, 0) for n in lengths["size"]])

    return quotas


def _same_cell(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
             seed: int = 7) -> tuple[DataFrame, Column]:
    """Quota per (source, size), and the seeded hash that ranks documents inside it.

    Columns: source, size, source_size, target, copies, last. A document is
    taken `copies` times, and once more if its hash is at most `last`.
    """
    rank = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"))
    rows = checkpointed(docs.select("source", n_words(F.col("text")).alias("size"), rank.alias("h")))
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, share, max_copies)
    known = lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).select(lengths["*"], "source_size", "target")
    quotas = checkpointed(known.groupBy("source").applyInPandas(
        _quotas(seed), "source string, size long, n long, source_size long, target double, copies int, extra long"))
    # The last hash taken: find the range of hashes that holds it by counting, then rank that range alone.
    some = small_or_shuffled(quotas.where("extra > 0 and extra < n").select("source", "size", "extra"))
    ranged = rows.withColumn("range", F.shiftright("h", 52))
    cells = ranged.groupBy("source", "size", "range").count()
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("upto", F.sum("count").over(before))
    cells = cells.join(some, _same_cell(cells, some)).select(cells["*"], "extra")
    cells = cells.where("upto >= extra and upto - count < extra").withColumn("nth", F.expr("extra - upto + count"))
    cut = ranged.join(cells, _same_cell(ranged, cells) & (ranged["range"] == cells["range"])).select(ranged["*"], "nth")
    cut = cut.withColumn("r", F.row_number().over(Window.partitionBy("source", "size").orderBy("h"))).where("r = nth")
    last = F.when(F.col("extra") >= F.col("n"), F.lit((1 << 63) - 1)).otherwise(F.col("h"))
    plan = quotas.join(cut.select("source", "size", "h"), _same_cell(quotas, cut), "left").select(
        quotas["source"], quotas["size"], "source_size", "target", "copies", last.alias("last"))
    return small_or_shuffled(checkpointed(plan)), rank


def _with_quota(docs: DataFrame, plan: DataFrame, rank: Column, size: str, copies: str) -> DataFrame:
    sized = docs.withColumn(size, n_words(F.col("text")))
    plan = plan.withColumnRenamed("size", free_name(sized, "quota_size"))
    joined = sized.join(plan.withColumnRenamed("source", "quota_source"), F.col("source").eqNullSafe(F.col("quota_source"))
                        & (F.col(size) == F.col(plan.columns[1])))
    return joined.withColumn(copies, F.col("copies") + F.coalesce(rank <= F.col("last"), F.lit(False)).cast("int"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
        seed: int = 7) -> DataFrame:
    """The mixed corpus: documents as often as they are taken, columns unchanged."""
    plan, rank = mix_plan(docs, weights, share, max_copies, seed)
    packed = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    taken = _with_quota(packed, plan, rank, "words", "times")
    return taken.where("times > 0").select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    plan, rank = mix_plan(docs)
    rows = _with_quota(docs.select("doc_id", "source", "text"), plan, rank, "words", "times")
    return rows.select("doc_id", F.col("words").alias("size"), "source_size", "target",
                       (F.col("words") * F.col("times")).alias("taken"))
