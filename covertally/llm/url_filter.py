"""Allow or block web addresses by rules and, where no rule fits, by the words in them.

Host names run words together ("casinowin"). A unigram model counted over all
addresses splits them with a Viterbi search, and a multinomial naive Bayes
classifier scores the words of host and path. It learns from addresses that
spell out a term of a short list of unwanted subjects, and so finds the words
that such sites use besides.

Null addresses and those without "://" have an empty host and path, match no rule
and are allowed. Both models sent to executors hold at most `MAX_WORDS` words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 100_000
#: (verdict, host and path prefix).
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Words that name unwanted sites and give the classifier its first examples.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "gambling", "pills", "poker", "porn", "sex", "slots", "spam",
            "viagra", "warez", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without "://"."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Verdict and text of the longest rule whose host is this one or a parent, and whose path begins this one."""
    verdict = rule = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        verdict = F.when(fits, decision).otherwise(verdict)
        rule = F.when(fits, text).otherwise(rule)
    return verdict, rule


class Segmenter:
    """Splits a run of letters into the likeliest words."""

    def __init__(self, counts: dict[str, int]) -> None:
        total = sum(counts.values()) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.longest = max(map(len, counts), default=1)
        # An unknown run costs more than any word, and more with every letter.
        self.unknown = math.log(total) + 3.0

    def split(self, name: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            ways = [(best[0][0] + self.unknown + 2.0 * end, 0)]
            for start in range(max(0, end - self.longest), end):
                if (cost := self.cost.get(name[start:end])) is not None:
                    ways.append((best[start][0] + cost, start))
                elif start:
                    ways.append((best[start][0] + self.unknown + 2.0 * (end - start), start))
            best.append(min(ways))
        out, end = [], len(name)
        while end:
            out.append(name[best[end][1] : end])
            end = best[end][1]
        return out[::-1]


def _letters_runs(host: Column, path: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+"), "")


def address_words(pages: DataFrame, host: Column, path: Column, known: Sequence[str] = UNWANTED) -> Column:
    """Words of host and path, split under a unigram model of all hosts."""
    runs = pages.select(host.alias("host"), F.explode(_letters_runs(host, path)).alias("word")).where("length(word) > 1")
    # Counted once a host: a name of joined words that only its own site uses is no word.
    common = runs.distinct().groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(MAX_WORDS)
    counts = {r["word"]: r["count"] for r in common.collect()}
    # A listed word is worth knowing even where it never stands alone.
    counts.update({w: max(counts.get(w, 0), 1 + sum(counts.values()) // 10_000) for w in known if len(w) > 2})
    segmenter = pages.sparkSession.sparkContext.broadcast(Segmenter(counts))

    def split(runs: pa.Array) -> pa.Array:
        seen: dict[str, list[str]] = {}
        out = []
        for address in runs.to_pylist():
            for run in address:
                if run not in seen:
                    seen[run] = segmenter.value.split(run)
            out.append([w for run in address for w in seen[run]])
        return pa.array(out, pa.list_(pa.string()))

    return F.arrow_udf(split, "array<string>")(_letters_runs(host, path))


def word_weights(examples: DataFrame) -> tuple[float, dict[str, float]]:
    """Naive Bayes: log odds before any word, and what each word adds. Takes `words` and a boolean `unwanted`."""
    classes = {r["unwanted"]: r["n"] for r in examples.groupBy("unwanted").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        return (-1.0 if classes.get(False, 1) else 1.0), {}
    bad = F.col("unwanted").cast("long")
    words = examples.select(F.explode("words").alias("word"), bad.alias("bad")).groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    totals = words.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).first()
    most = words.orderBy(F.desc(F.col("bad") + F.col("good")), "word").limit(MAX_WORDS)
    rows = most.collect()
    return math.log(classes[True] / classes[False]), {
        r["word"]: math.log((r["bad"] + 0.1) / (totals["bad"] + 0.1 * totals["n"]))
        - math.log((r["good"] + 0.1) / (totals["good"] + 0.1 * totals["n"])) for r in rows}


def unwanted_odds(pages: DataFrame, words: Column, unwanted: Sequence[str] = UNWANTED) -> Column:
    """Log odds that an address is unwanted."""
    listed = F.array(*map(F.lit, unwanted))
    examples = pages.select(words.alias("words")).select("words", F.arrays_overlap("words", listed).alias("unwanted"))
    model = pages.sparkSession.sparkContext.broadcast(word_weights(examples))

    def score(words: pa.Array) -> pa.Array:
        prior, weights = model.value
        return pa.array([prior + sum(weights.get(w, 0.0) for w in row) for row in words.to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(words)


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = address_words(rows, F.col("host"), F.col("path"))
    odds = unwanted_odds(rows, words)
    verdict, rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_words = F.when(odds > 0, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_words).alias("verdict"),
                       odds.alias("unwanted_odds"))
