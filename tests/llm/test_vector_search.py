import numpy as np
import pytest

from pitchlake.llm import polytope_search, segment_search


@pytest.fixture(scope="module")
def rows():
    """Vectors made up for the test: a tight cluster, copies, spread ones, and odd rows that take no part."""
    rng = np.random.default_rng(1)
    centre = rng.normal(size=24)
    vectors = [centre + rng.normal(size=24) * 0.05 for _ in range(150)] + [centre] * 40 + list(rng.normal(size=(300, 24)))
    vectors = [(v / np.linalg.norm(v)).astype(np.float32).tolist() for v in vectors]
    odd = [None, [], [float("nan")] * 24, [None] * 24, [float("inf")] + [0.0] * 23]
    return [(i, v, i) for i, v in enumerate(vectors + odd)] + [(0, vectors[0], 0)]


def brute(rows, convert, k=20):
    good = {i: convert(np.array(v, float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    ids, x = list(good), np.stack(list(good.values()))
    out = {}
    for q in (i for i in ids if i % 20 == 0):
        scores = np.round(x @ good[q], 12)
        out[q] = [i for _, i in sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != q)][:k]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_exact_search_equals_brute_force(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, block int")
    got = found(segment_search.top_products(vectors, vectors.where("vec_id % 20 = 0")))
    assert got == brute(rows, lambda v: np.floor(64 * v))


def test_approximate_search_finds_nine_in_ten(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, block int")
    got, want = found(polytope_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))), brute(rows, lambda v: v)
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / len(want[q]) for q in want]) >= 0.9
    assert all(len(set(v)) == 20 for v in got.values())


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i == j) for j in range(3)]) for i in range(3)], "vec_id long, embedding array<float>")
    for search in (polytope_search.nearest, segment_search.top_products):
        assert found(search(few, few)) == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
        assert search(few.limit(0), few.limit(0)).count() == 0
