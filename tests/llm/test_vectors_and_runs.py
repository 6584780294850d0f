"""Periodic runs, whitening and near copies of vectors against brute force, on small made-up rows."""

import math
import random

import numpy as np

from candlelake.llm import periodic_runs, vector_dedup, whitening

VECTORS = "vec_id long, embedding array<float>, label int, node string, vector int, whitened string"


def brute_runs(words):
    """(start, length, period) of every run, by trying every period at every place."""
    found = []
    for q in range(1, len(words) // periodic_runs.LEAST_PERIODS + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p))
                          for p in range(1, q))
            if end > start and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_match_brute_force(spark):
    rng, texts = random.Random(2), [None, "", " \n\t ", "a", "a " * 6, "a " * 5, "a b " * 4, "ab ab ab a b a b a b a b"]
    for _ in range(300):
        letters = "abcde"[:rng.randint(1, 5)]
        words = [rng.choice(letters) for _ in range(rng.randrange(20))]
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 8))]
        words += (unit * 9)[:rng.randint(1, 50)] + words[:rng.randrange(8)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words * rng.choice([1, 1, 4])))
    texts += ["x y " * 40_000 + "z", "Ünï ß c " * 7, texts[-1], texts[-1]]
    rows = spark.createDataFrame([(i, t, "mine", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, start int")
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_runs(words) if len(words) < 1000 else [(0, 80_000, 2)]
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        assert got[i]["collapsed"] == collapsed(words, runs) and got[i]["n_words"] == len(words)
        assert got[i]["start"] == i
    assert periodic_runs.periodic_runs(rows.limit(0)).count() == 0


def unit(rng, dims=64):
    v = rng.standard_normal(dims)
    return v / np.linalg.norm(v)


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 16)
    rng, rows = np.random.default_rng(4), []
    for _ in range(12):
        centre = unit(rng)
        for _ in range(rng.integers(1, 14)):
            rows.append(((centre + unit(rng) * rng.choice([0, 0.05, 0.13, 0.2])) * rng.choice([1, 3e-9, 5e7]), 1))
    rows += [(v, 2) for v, _ in rows[:20]] + [(rows[0][0], None)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] * 64, [1.0] * 3, [1.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, [1.0] * 3, 1), (2000, [1.0] * 3, 1)]
    table = spark.createDataFrame([(*r, "n", 5, "w") for r in rows], VECTORS)
    got = sorted(tuple(r) for r in vector_dedup.near_copies(spark, table).collect())

    def linked(a, b):
        x, y = (np.array(r[1] or [0], float) for r in (a, b))
        if a[2] is None or a[2] != b[2] or len(x) != len(y) or not np.isfinite([*x, *y]).all():
            return False
        long = np.linalg.norm(x) * np.linalg.norm(y)
        return long > 0 and x @ y / long >= 0.98

    links = [[j for j in range(len(rows)) if j != i and linked(rows[i], rows[j])] for i in range(len(rows))]
    lowest = [r[0] for r in rows]
    for _ in rows:
        lowest = [min([low, *(lowest[j] for j in near)]) for low, near in zip(lowest, links)]
    assert got == sorted((r[0], len(n), low, low == r[0]) for r, n, low in zip(rows, links, lowest))
    assert sum(map(len, links)) > 100
    assert vector_dedup.near_copies(spark, table.limit(0)).count() == 0


def test_whitening_matches_eigenvectors(spark):
    rng = np.random.default_rng(6)
    # Far from zero, with two equal variances and a dimension that does not vary.
    data = np.floor(rng.standard_normal((400, 12)) * [900, 700, 500, 300, 200, 100, 90, 80, 70, 60, 50, 0]) + 1e5
    data = np.concatenate([data, data[:, [1, 0, *range(2, 12)]]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 12, 1), (903, [math.nan] * 12, 1), (904, [1.0] * 3, 1)]
    table = spark.createDataFrame([(*r, "n", 5, "w") for r in rows + odd], VECTORS.replace("float", "double"))
    fitted = whitening.fit(spark, table, components=20)
    variances = np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1]
    assert fitted.count == len(data) and np.allclose(fitted.variances, variances[:11], rtol=1e-10)
    assert fitted.identity_error < 1e-9 and (fitted.sums == data.sum(0)).all()
    got = {r["vec_id"]: r["whitened"] for r in whitening.whiten(table, fitted).collect()}
    assert len(got) == len(rows) + len(odd) and all(got[i] is None for i, _, _ in odd)
    placed = np.array([got[i] for i, _, _ in rows])
    assert np.allclose(placed.T @ placed / len(data), np.eye(11), atol=1e-9) and np.allclose(placed.mean(0), 0)
    few = whitening.fit(spark, table, components=3)
    assert np.allclose(few.variances, variances[:3], rtol=1e-10) and few.identity_error < 1e-9
    assert whitening.fit(spark, table.limit(0)) is None
    alone = whitening.fit(spark, table.where("vec_id = 0"))
    assert alone.components.shape == (12, 0)
    assert [r["whitened"] for r in whitening.whiten(table.where("vec_id = 0"), alone).collect()] == [[]]


def test_one_run_leaves_no_equal_variance_out():
    """An early end must not hide that several directions vary equally."""
    scale = np.array([5.0, 5.0, 5.0, 2.0] + [1.0] * 60)
    found, values, complete = whitening.leading_components(
        lambda v: scale ** 2 * v, 64, 2, np.zeros((64, 0)), 0)
    assert np.isclose(values[0], 5) and (complete or len(values) < 64)
