"""Judge documents by rules on their text and by how often their host breaks them.

Rule failures are summed per host. A host with few documents has an unreliable
failure rate, so rates are shrunk towards the corpus: an empirical beta prior is
fitted to all hosts by the method of moments. A host whose shrunk rate exceeds
the limit loses all its documents; all others keep those that pass the rules.

Everything is built-in column arithmetic inside each row; only one failure count
per host is shuffled, so a host with a third of all rows costs no more than others.
Null texts have no words and fail. A null host is a host of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertally.llm.spark_io import checkpointed, small_or_shuffled

SYMBOLS = "[#*$%&|<>]"
#: Hosts are rejected when their shrunk rate of failing documents exceeds this.
HOST_LIMIT = 0.6


def _words(text: Column) -> Column:
    # Splitting at one plain character needs no regular expression per word.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed a single time although it is used several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_places(runs: Column) -> Column:
    """Places of hashes that occur at least twice, in order. Sorted, equal hashes are neighbours."""
    pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    same = lambda r, x, i: F.coalesce(F.get(r, i)["hash"] == x["hash"], F.lit(False))
    return _once(pairs, lambda r: F.sort_array(F.transform(
        F.filter(r, lambda x, i: same(r, x, i - 1) | same(r, x, i + 1)), lambda x: x["place"])))


def _covered(runs: Column) -> Column:
    return _once(_repeated_places(runs), lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda a, b: a + b))


def _repeated_words(words: Column) -> Column:
    """Words covered by runs of three words that occur at least twice."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    repeated = _once(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(_covered(r)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(repeated).cast("long")


def text_counts(text: Column) -> list[Column]:
    """A struct of the counts that need the words, then the numbers of symbols and of repeated lines."""
    text = F.coalesce(text, F.lit(""))
    per_word = _once(_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return [per_word.alias("words"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines")]


def host_verdicts(rated: DataFrame, host: str = "host", failed: str = "failed", limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate, and whether the host is rejected."""
    hosts = checkpointed(rated.groupBy(host).agg(
        F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(F.sum("n_failed").alias("f"), F.sum("n_docs").alias("n"), F.count("*").alias("hosts"),
                    F.sum(F.col("n_docs") * rate * rate).alias("squares")).first()
    if not fit["n"]:
        return hosts.withColumns({"shrunk_rate": F.lit(0.0), "rejected": F.lit(False)})
    mean = fit["f"] / fit["n"]
    # Spread of rates between hosts, less what counting a finite number of documents adds.
    spread = fit["squares"] / fit["n"] - mean**2 - mean * (1 - mean) * fit["hosts"] / fit["n"]
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e4) if spread > 0 else 1e4
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumns({"shrunk_rate": shrunk, "rejected": shrunk > limit})


def judge_documents(docs: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Rule counts of every document, whether it fails the basic rules, and the final verdict."""
    rows = docs.select("doc_id", F.col("source").alias("host"), *text_counts(F.col("text")))
    rows = rows.select("doc_id", "host", "words.n_words", "words.word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = checkpointed(rows.withColumn("base_failed", base))
    # A host is also held to limits that a single document may exceed without harm.
    failed = F.col("base_failed") | (10 * F.col("n_symbols") > F.col("word_chars")) | (2 * F.col("n_dup_lines") > F.col("n_words"))
    hosts = host_verdicts(rows.withColumn("failed", failed), limit=limit)
    hosts = small_or_shuffled(hosts.select(F.col("host").alias("judged"), "shrunk_rate", "rejected"))
    joined = rows.join(hosts, rows["host"].eqNullSafe(hosts["judged"]))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.col("rejected")).alias("kept"), "shrunk_rate")
