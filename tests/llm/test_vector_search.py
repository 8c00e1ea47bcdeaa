import numpy as np

from tidemark.llm.vector_search import SearchSettings, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(ids, points, query, k):
    scores = (points * points[ids == query][0]).sum(1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return list(zip(ids[order].tolist(), scores[order].tolist()))


def test_recall_and_scores(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(30, 16))
    points = (centres[random.integers(0, 30, 3000)] + 0.7 * random.normal(size=(3000, 16))).astype(np.float32)
    points[100:400] = points[100]  # many equal vectors: ties go to the smaller id
    ids = np.arange(3000)
    frame = spark.createDataFrame([(int(i), p.tolist(), 0) for i, p in zip(ids, points)], SCHEMA)
    found = {}
    for r in nearest_vectors(frame, settings=SearchSettings(list_size=100, block=64)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20)) and all(len(x) == 20 for x in found.values())
    expected = {q: by_hand(ids, points.astype(float), q, 20) for q in found}
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in found)
    assert hits >= 0.9 * 20 * len(found)
    assert [i for i, _ in found[100]] == list(range(101, 121))
    exact = dict(expected[40])
    assert all(abs(s - exact[i]) < 1e-12 for i, s in found[40] if i in exact)


def test_recall_holds_over_many_lists(spark):
    points = np.random.default_rng(4).normal(size=(12_000, 32)).astype(np.float32)  # without structure: the hardest case
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], SCHEMA)
    found = {}
    for r in nearest_vectors(frame, settings=SearchSettings(list_size=12)).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    ids, exact = np.arange(len(points)), points.astype(float)
    hits = sum(len(found[q] & {i for i, _ in by_hand(ids, exact, q, 20)}) for q in range(0, 12_000, 20))
    assert hits >= 0.9 * 20 * 600


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, [1.0]), (8, [0.5, 0.5]), (8, [0.5, 0.5]), (20, []), (40, [-1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found = [tuple(r) for r in nearest_vectors(frame).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1, 0.5), (0, 2, 8, 0.5), (0, 3, 40, -1.0), (40, 1, 1, -0.5), (40, 2, 8, -0.5), (40, 3, 0, -1.0)]
    assert nearest_vectors(frame.limit(0)).collect() == []
