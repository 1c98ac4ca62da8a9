"""Nearest neighbours against comparing all vectors."""

import numpy as np
import pytest

from stratarates.llm import neighbours
from stratarates.llm.neighbours import nearest_neighbours


def _exact(rows, k):
    known = {}
    for vec_id, v in rows:
        x = None if v is None or None in v else np.array(v, dtype=np.float64)
        if vec_id is not None and x is not None and len(x) and np.isfinite(x).all() and x.any():
            known[vec_id] = x
    out = {}
    for q in (i for i in known if i % 50 == 0):
        x = known[q]
        others = [(-float((x * y).sum() / (np.sqrt((x * x).sum()) * np.sqrt((y * y).sum()))), i) for i, y in known.items() if i != q and len(y) == len(x)]
        out[q] = sorted(others)[:k]
    return out


def _found(spark, rows, kind="float"):
    table = spark.createDataFrame([(*r, 0) for r in rows], f"vec_id LONG, embedding ARRAY<{kind}>, score INT").repartition(4)
    out = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    points = np.concatenate([centres[rng.integers(40, size=3000)] + 0.3 * rng.normal(size=(3000, 16)), rng.normal(size=(1000, 16))])
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(points)]
    found, true = _found(spark, rows), _exact(rows, 5)
    assert found.keys() == true.keys() and all(len(f) == 5 for f in found.values())
    hits = sum(len({i for _, i in found[q]} & {i for _, i in true[q]}) for q in true)
    assert hits >= 0.9 * 5 * len(true)


def test_copies_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BIN_VALUES", 30)
    monkeypatch.setattr(neighbours, "MOST_ASKED", 2)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(100, 400)] + [(i, [1.0, float(i), 0.0]) for i in range(60)]
    rows += [(1000, None), (1050, [0.0, 0.0, 0.0]), (1100, [1.0, None, 1.0]), (1150, [float("nan"), 1.0, 1.0]), (1200, [float("inf"), 1.0, 1.0])]
    rows += [(1250, []), (1300, [1.0, 0.5]), (1301, [0.5, 1.0]), (1350, [1e300, 1e300, 1e-300]), (1351, [-1e300, 1e300, 0.0]), (None, [1.0, 2.0, 3.0])]
    found = _found(spark, rows, "double")
    with np.errstate(over="ignore", invalid="ignore"):
        true = _exact([(i, v if v is None or None in v or max(map(abs, v), default=0) < 1e200 else [x / 2.0**900 for x in v]) for i, v in rows], 5)
    assert found.keys() == true.keys() and len(found[1300]) == 1
    for q, expected in true.items():
        assert [i for _, i in found[q]] == [i for _, i in expected]
        assert [s for s, _ in found[q]] == pytest.approx([s for s, _ in expected], abs=1e-15)


def test_empty_tables_and_single_rows(spark):
    assert _found(spark, []) == {} and _found(spark, [(50, [1.0, 2.0])]) == {} and _found(spark, [(50, None)]) == {}
