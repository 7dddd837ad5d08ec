"""Near duplicates by sketches against a comparison of all pairs, on small invented texts."""

import random
import re

import numpy as np
import pytest

from covertally.llm import sketch_dedup as S

SCHEMA = "doc_id long, text string, component string"


def _rows(seed: int = 8) -> list:
    """Made-up texts: exact and near copies of a few, chains of small changes, short, empty and null ones, equal ids."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdeiklmnorstuäé") for _ in range(rng.randint(2, 8)))
    texts = [None, "", " \n", "One", "one", "a b", "A  b", "a b c", "tie tie tie tie tie"]
    for _ in range(15):
        base = [word() for _ in range(rng.randint(30, 300))]
        texts += [" ".join(base)] * 2
        for _ in range(12):
            near = list(base) if rng.random() < 0.7 else texts[-1].split()
            for _ in range(rng.randint(1, 6)):
                near[rng.randrange(len(near))] = word()
            texts.append(" ".join(near))
    texts.append(" ".join(word() for _ in range(30_000)))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows + [(12, texts[40], "same id"), (None, texts[12], "no id"), (None, "only here without id", "no id")]


def _plain(rows: list) -> list:
    sets = []
    for _, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _, _) in enumerate(rows):
        name = min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None)
        out.append((doc_id, len(sets[i]), name, name is None or doc_id == name))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [S.BLOCK, 3000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(S, "BLOCK", block)
    rows = _rows()
    found = S.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == _plain(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert S.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_registers_merge_and_estimate_the_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 63, 40_000, dtype=np.uint64)
    for common in (2_000, 9_000):
        a, b = pool[:10_000], pool[10_000 - common : 20_000 - common]
        sketch = S.registers(np.concatenate((a, b, pool[: 20_000 - common])), np.array([0, 10_000, 20_000, 40_000 - common]))
        assert (np.maximum(sketch[0], sketch[1]) == sketch[2]).all()
        n = np.array([10_000])
        above, below = np.array([(sketch[0] > sketch[1]).sum()]), np.array([(sketch[0] < sketch[1]).sum()])
        true = common / (20_000 - common)
        assert abs(S.likeliest_similarity(n, n, above, below, 125)[0] - true) < 4 * (true * (1 - true) / 125) ** 0.5 + 0.01
