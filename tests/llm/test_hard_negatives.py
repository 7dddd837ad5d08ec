"""Hard negatives against a plain scoring of all pairs, on small invented vectors."""

import math
import random

import numpy as np
import pytest

from covertally.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, note string"


def _rows(seed: int = 3) -> list:
    """Made-up vectors: ties, one vector that many rows share, negative and large values, unusable rows."""
    rng = random.Random(seed)
    common = [rng.uniform(0, 1) for _ in range(19)]
    rows = []
    for i in range(700):
        vector = common if i % 3 == 0 else [rng.choice((rng.uniform(-1, 1), rng.uniform(0, 1), 0.25)) for _ in range(19)]
        rows.append((i, rng.choice((0, 0, 0, 1, 2, 5)), vector, "x"))
    rows[20] = (20, 3, [9000.5] * 19, "x")  # the only row of its label, and an anchor
    rows[41] = (41, 0, [-1.0] * 19, None)
    rows += [(None, 1, common, "x"), (701, None, common, "x"), (702, 1, None, "x"), (703, 1, [*common[:5], None, *common[6:]], "x"),
             (704, 1, [*common[:5], math.inf, *common[6:]], "x"), (705, 1, [math.nan] * 19, "x"), (706, 1, [], "x"),
             (707, 1, common[:7], "x"), (60, 0, rows[60][2], "again"), (61, 2, [0.5] * 19, "again")]
    return rows


def _plain(rows: list, every: int) -> set:
    usable: dict = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        vector = [float(np.float32(x)) for x in vector]
        usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    points = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    out = set()
    for a, (label, v) in points.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in points.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(s, i) for s, i, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("batch", [8192, 9])
def test_negatives_equal_a_plain_scoring_of_all_pairs(spark, batch):
    rows = _rows()
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), every=20, batch=batch).collect()
    expected = _plain(rows, 20)
    assert len(found) == len(expected) > 500
    assert {tuple(r) for r in found} == expected


def test_an_empty_table_has_no_negatives(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_looked_up_scores_equal_products():
    rng = np.random.default_rng(1)
    for largest in (1, 300, H.LARGEST):
        rows = rng.integers(-largest, largest, (50, 21))
        anchors = rng.integers(-largest, largest, (7, 21))
        assert (H.scores(H.bit_planes(rows), H._tables(anchors, largest)) == rows @ anchors.T).all()
