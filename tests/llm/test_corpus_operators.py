"""The corpus operators against brute-force versions, on small invented texts."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from covertally.llm import (
    decontamination, host_rules, jaccard_join, licences, mixing, quality, sharding, suffix_dedup, toxicity, url_filter,
)
from covertally.llm.spark_io import checkpointed

SCHEMA = "doc_id long, text string, source string, score double"


def _texts(seed: int = 5) -> list:
    """Made-up texts: nulls, blanks, ties, exact and near copies, one shared passage, one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdeiklmnorstuäé") for _ in range(rng.randint(2, 8)))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n\t ", "one", "One", "a b c", "tie tie tie tie tie tie"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(8, 120))]
        texts += [" ".join(base)] * 2
        for _ in range(3):
            near = list(base)
            near[rng.randrange(len(near))] = word()
            texts.append(" ".join(near))
        texts.append(" ".join([word(), passage, *base[:20]]))
    texts.append("\n".join(" ".join(word() for _ in range(9)) for _ in range(2500)))
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return checkpointed(spark.createDataFrame(_texts(), SCHEMA).repartition(4))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    words = _texts()[10][1].split()
    return spark.createDataFrame([(1, " ".join(words[:15])), (2, None), (3, "a, B c!"), (3, "a, B c!")],
                                 "item_id long, text string")


def test_groups_equal_a_comparison_of_all_pairs(docs):
    sets = {}
    for row in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").lower())
        sets[row["doc_id"]] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}


def test_a_file_of_many_variants_loses_no_link(spark, monkeypatch):
    """Made-up variants of one text with a few changed words each: some link, some do not, and all share files."""
    monkeypatch.setattr(jaccard_join, "WIDE", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng = random.Random(2)
    texts = [[f"w{i}" for i in range(90)] for _ in range(70)]
    for i, text in enumerate(texts):
        for _ in range(rng.randint(1, 3)):
            text[rng.randrange(90)] = f"x{i}"
    sets = [{tuple(t[i : i + 4]) for i in range(87)} for t in texts]
    group = list(range(70))
    for a in range(70):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs).collect()}
    assert 1 < len(set(group)) < 70 and got == dict(enumerate(group))


def test_comparing_sets_stores_no_texts(docs, monkeypatch):
    kept = []
    monkeypatch.setattr(jaccard_join, "stored", lambda frame: kept.append(frame.columns) or checkpointed(frame))
    once = jaccard_join.similar_groups(docs).distinct().collect()
    assert kept and not any("text" in columns for columns in kept)
    twice = jaccard_join.similar_groups(docs.union(docs)).distinct().collect()  # rows with the same id are one document
    assert sorted(once) == sorted(twice)


def test_search_finds_all_sets_with_enough_in_common():
    rng = np.random.default_rng(3)
    for _ in range(50):
        sets = [np.unique(rng.integers(0, 40, rng.integers(1, 40))).astype(np.uint64) for _ in range(12)]
        needed = rng.integers(1, 20, 11)
        exact = [i for i, s in enumerate(sets[1:]) if len(np.intersect1d(s, sets[0])) >= needed[i]]
        assert sorted(jaccard_join.divide_skip(sets[0], jaccard_join.inverted_lists(sets[1:]), needed)) == exact


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(100):
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 15))) for _ in range(4)]
        order = suffix_dedup.suffix_order(texts)
        assert [texts[w][i:] for w, i in order] == sorted(t[i:] for t in texts for i in range(len(t)))


@pytest.mark.parametrize("variants", [suffix_dedup.VARIANTS, 1])  # 1: all strings are sorted in blocks and merged
def test_removed_bytes_equal_a_search_of_all_strings(docs, monkeypatch, variants):
    monkeypatch.setattr(suffix_dedup, "VARIANTS", variants)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 50)
    monkeypatch.setattr(suffix_dedup, "BROADCAST_CONTEXTS", variants)  # 1: contexts are shuffled
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    first, expected = {}, {}
    for d in sorted(texts):
        gone = set()
        for i in range(len(texts[d]) - 49):
            if first.setdefault(texts[d][i : i + 50], d) < d:
                gone.update(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(texts[d]) if i not in gone)
        expected[d] = (len(texts[d]), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:] for r in suffix_dedup.repeats_report(docs).collect()}
    assert got == expected


def test_frequent_contexts_give_the_same_bytes(docs, monkeypatch):
    expected = sorted(suffix_dedup.repeats_report(docs).collect())
    monkeypatch.setattr(suffix_dedup, "FREQUENT", 3)
    assert sorted(suffix_dedup.repeats_report(docs).collect()) == expected


def test_only_segments_of_repeated_contexts_are_shuffled(spark):
    """Made-up random texts, two of which share a passage; the filter has room for few wrong guesses."""
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefghijklmnop") for _ in range(3000)) for _ in range(40)]
    texts[7] = texts[7][:1000] + texts[3][1000:1300] + texts[7][1300:]
    docs = suffix_dedup.keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    repeated = spark.sparkContext.broadcast(suffix_dedup.repeated_contexts(docs, 50, 12, 256, 1 << 20))
    packed = docs.mapInArrow(suffix_dedup._segments(50, 12, 256, repeated), "bucket long, " + ", ".join(
        f"{c} binary" for c in suffix_dedup._SEGMENT))
    moved = packed.select((F.sum(F.octet_length("context")) / 8).cast("long")).first()[0]
    assert 20 <= moved < 120  # of about 11,000


def test_texts_of_one_document_lose_only_what_earlier_documents_have(spark):
    line = "".join(chr(97 + i * i % 23) for i in range(80))
    rows = [(1, line), (1, line), (1, "x" + line), (2, "--" + line), (2, "c"), (None, line), (2, None)]
    got = suffix_dedup.repeats_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in got) == [
        (0, 80, 0), (1, 80, 0), (1, 80, 0), (1, 81, 0), (2, 0, 0), (2, 1, 0), (2, 82, 80)]


def test_finding_segments_takes_little_memory():
    """Made-up random texts of 16 MB in all, every context of which counts as repeated."""
    letters = np.random.default_rng(4).integers(97, 123, 1 << 24, dtype=np.uint8).tobytes().decode()
    texts = [letters[i : i + 4096] for i in range(0, len(letters), 4096)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array([0] * len(texts)), pa.array(texts)], ["doc_id", "text_key", "text"])
    repeated = SimpleNamespace(value=(np.full(1 << 17, 255, dtype=np.uint8), np.empty(0, dtype=np.int64)))
    tracemalloc.start()
    try:
        for rows in (suffix_dedup._contexts(50, 12, 256), suffix_dedup._segments(50, 12, 256, repeated)):
            tracemalloc.reset_peak()
            assert sum(found.num_rows for found in rows(iter([batch]))) >= 256
            assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("at_once", [2_000_000, 2])
def test_benchmark_words_are_found_in_one_or_several_scans(docs, items, at_once):
    found = docs.select("doc_id", decontamination.contamination(items, F.col("text"), at_once=at_once).alias("f"))
    got = {r["doc_id"]: r["f"] for r in found.collect()}
    assert got[5]["hits"] == [0, 1, 2] and got[5]["items"] == ["3"]
    assert got[0]["n_words"] == 0 and got[10]["items"] == ["1"] and got[10]["hits"][:15] == list(range(15))


def test_spans_are_cut_and_documents_dropped(docs, items):
    text, found = F.col("text"), decontamination.contamination(items, F.col("text"))
    cut = {r[0]: r[1] for r in docs.select("doc_id", decontamination.cut_spans(text, found)).collect()}
    assert cut[0] is None and cut[5].strip() == "" and cut[3] == "one"
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.where("doc_id in (5, 10)").count() == 0


def test_budget_is_met_exactly_where_lengths_allow():
    taken = mixing.fit_budget(1_000_001, {1: 5, 7: 4000, 90_000: 20, 300: 900})
    assert sum(n * c for n, c in taken.items()) == 1_000_001
    assert mixing.fit_budget(5, {2: 10}) == {2: 2}


def test_all_lengths_give_their_share_of_a_large_budget():
    counts = {length: 3 for length in range(100, 2100)}
    total = sum(length * n for length, n in counts.items())
    picks = [mixing.fit_budget(total // 4, counts, start) for start in (0.1, 0.6)]
    assert picks[0] != picks[1]
    for taken in picks:
        assert sum(length * n for length, n in taken.items()) == total // 4
        for low in range(100, 2100, 500):
            assert sum(taken.get(length, 0) for length in range(low, low + 500)) == pytest.approx(375, abs=8)


def test_mix_meets_targets(docs):
    rows = mixing.mix_report(docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        taken[r["target"]] += r["taken"]
        targets[r["target"]] = r["source_size"]
        assert r["taken"] <= 2 * r["size"]
    assert sum(targets) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(t <= 2 * s for t, s in targets.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.n_words(F.col("text")))).first()[0] == sum(taken.values())


def test_shards_are_equal_and_stable(docs):
    placed = [sorted(map(tuple, sharding.shard_plan(d, 5).collect())) for d in (docs, docs.repartition(3))]
    assert placed[0] == placed[1]
    sizes = Counter(r[4] for r in placed[0])
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r[4], r[5]) for r in placed[0]) == sorted((s, i) for s, n in sizes.items() for i in range(n))


def test_shards_hold_whole_rows_in_shuffled_order(spark, docs, tmp_path):
    placed = sharding.shuffle_into_shards(docs, 3, seed=1)
    stored = sharding.store_shards(placed, f"{tmp_path}/shards")
    assert stored.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(repr, stored.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == ["shard=0", "shard=1", "shard=2"]
    ids = []
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        rows = spark.read.parquet(str(file)).coalesce(1).collect()
        assert [r["slot"] for r in rows] == sorted(r["slot"] for r in rows)
        ids += [[r["doc_id"] for r in rows]]
    assert any(i != sorted(i) for i in ids)


def test_word_runs_and_lines_are_counted(docs):
    got = {r["doc_id"]: r for r in host_rules.judge_documents(docs).collect()}
    assert len(got) == docs.count()
    for row in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + k for i, r in enumerate(zip(w, w[1:], w[2:], strict=False)) if runs[r] > 1 for k in range(3)}
        lines = [x for x in (row["text"] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", row["text"] or "")), len(lines) - len(set(lines)),
                    len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert tuple(got[row["doc_id"]])[1:7] == expected


def test_bad_host_is_rejected(spark):
    rated = spark.createDataFrame([(f"h{i % 10}", i % 10 == 0 or i % 17 == 0) for i in range(2000)], "host string, failed boolean")
    assert [r["host"] for r in host_rules.host_verdicts(rated).where("rejected").collect()] == ["h0"]


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.score_documents(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_disguised_words_are_restored(spark, data_root):
    model = toxicity.letter_model(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    for written, plain in (("m0r0n", "moron"), ("l0oooser", "loser"), ("cl0wn", "clown"), ("$cum", "scum")):
        assert toxicity.restore(written, model) == plain


def test_toxic_words_count_in_any_spelling(spark):
    # Invented documents; "grumble" stands for an insult.
    rows = [(i, f"some plain words {i} " + ("grumble" if i % 4 == 0 else "gamble"), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    model = toxicity.fit(docs, docs.select("doc_id", F.col("bad").cast("int").alias("label")))
    new = spark.createDataFrame([("you grumble",), ("a gamble",), ("g r u m b l e",), (None,)], "text string")
    scores = [r[0] for r in new.coalesce(1).select(toxicity.toxicity(model, F.col("text"), spark)).collect()]
    assert [s >= 0.5 for s in scores] == [True, False, True, False]


def test_signs_at_the_edges_and_doubled_letters_hide_nothing(spark):
    # Invented documents; "idolater" stands for an insult. The misspelled texts are made up for the test.
    rows = [(i, f"some plain words {i} " + ("idolater" if i % 4 == 0 else "gamble"), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    model = toxicity.fit(docs, docs.select("doc_id", F.col("bad").cast("int").alias("label")))
    texts = ["you !dolater", "you (!dolater)!", "an !do|ater.", "iiddoollaatteerr", "IiDdOoLlAaTtEeRr", "(gamble)!", "ggaammbbllee"]
    new = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in new.coalesce(1).select(toxicity.toxicity(model, F.col("text"), spark)).collect()]
    assert [s >= 0.5 for s in scores] == [True] * 5 + [False] * 2


def test_longest_rule_decides_and_joined_words_are_split(spark):
    urls = [None, "no address", "HTTPS://Www.Example.NET/en/x?q", "http://a.net/de", "http://myexample.com/de/1",
            "http://example.com/de/1", "http://casinowin.org/", "http://garden.org/x", "http://win-casino.org/",
            "http://garden-club.org/", "http://club.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: r for r in url_filter.judge_addresses(pages).collect()}
    assert [got[i]["rule"] for i in range(6)] == [None, None, "example.net/en/", "net/", None, "example.com/de/"]
    assert (got[2]["host"], got[2]["path"], got[0]["host"]) == ("www.example.net", "/en/x", "")
    assert [got[i]["verdict"] for i in (2, 3, 6, 7)] == ["allow", "block", "block", "allow"]


def test_licence_families(spark):
    docs = spark.createDataFrame([(1, "Text.\nReleased under the MIT License."), (2, None), (3, "Her license plate was stolen.")],
                                 "doc_id long, text string")
    got = [(r["doc_id"], r["family"], r["confirmed"]) for r in licences.find_licences(docs).orderBy("doc_id").collect()]
    assert got == [(1, "MIT", True), (3, "unknown", False)]


def test_notices_without_a_word_of_licensing_are_found(spark):
    docs = spark.createDataFrame([(1, "All rights reserved."), (2, "Creative Commons Attribution 4.0 International"),
                                  (3, "Nothing to see.")], "doc_id long, text string")
    got = {r["doc_id"]: (r["family"], r["confirmed"]) for r in licences.find_licences(docs).collect()}
    assert got == {1: ("Reserved", True), 2: ("CC-BY", True)}


def test_notices_inside_long_lines_are_found(spark):
    filler = [f"filler{i}" for i in range(600)]
    texts = [" ".join([*filler[:at], notice, *filler[at:]]) for at in (0, 295, 301, 600)
             for notice in ("Released under the MIT License.", licences.NOTICES["MIT"][3])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r["family"], r["confirmed"]) for r in licences.find_licences(docs).collect()]
    assert got == [("MIT", True)] * len(texts)


def test_empty_tables_give_empty_results(nothing, items, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [jaccard_join.similar_groups(nothing), suffix_dedup.repeats_report(nothing), mixing.mix(nothing),
               decontamination.contamination_report(nothing, items), sharding.shard_plan(nothing),
               host_rules.judge_documents(nothing), licences.find_licences(nothing),
               quality.score_documents(nothing, labels), toxicity.score_documents(nothing, labels)]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_the_columns(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    columns = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").columns
    assert result.columns == [*columns, "shard", "slot"] and result.count() > 0
