"""Vector search against all pairs."""

import numpy as np

from bedwatch.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (750, [0.0] * 16), (800, [float("nan")] * 16), (850, [1.0]), (None, vectors[0].tolist()), (5, vectors[5].tolist())]
    got = nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 50 = 0").collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = total = 0
    for query in range(0, 600, 50):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        score = unit @ unit[query]
        want = [i for i in np.lexsort((np.arange(600), -score.round(12))) if i != query][:5]
        hits += len({r.vec_id for r in own} & set(want))
        total += 5
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
    assert {r.query_id for r in got} == set(range(0, 600, 50))
    assert hits >= 0.9 * total
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 150] == [100, 101, 102, 103, 104]


def test_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), "true").count() == 0
    assert nearest_neighbours(spark.createDataFrame([(50, [1.0, 2.0])], SCHEMA), "true").count() == 0


def test_near_and_scaled_copies_are_told_apart(spark):
    rng = np.random.default_rng(4)
    one = rng.integers(-9, 10, 16).astype(np.float32)
    near = one + rng.normal(size=(1500, 16)).astype(np.float32) * 1e-3
    scaled = rng.integers(-9, 10, 16) * np.arange(1, 501, dtype=np.float32)[:, None]
    vectors = np.concatenate((near, scaled[rng.permutation(500)], rng.normal(size=(500, 16)).astype(np.float32)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 100 = 0 AND vec_id < 2000").collect()
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for query in range(0, 2000, 100):
        score = (unit @ unit[query]).round(14)
        score[query] = -2
        want = np.lexsort((np.arange(len(score)), -score))[:5]
        assert [r.vec_id for r in sorted(got) if r.query_id == query] == want.tolist()
