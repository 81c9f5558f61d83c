import numpy as np

from petrolens.llm.cover_tree import Search
from petrolens.llm.vector_search import highest_products, quantised


def by_hand(queries, ids, vectors, k):
    for i, q in queries:
        ranked = sorted((-int(q @ v), int(j)) for j, v in zip(ids, vectors) if j != i)[:k]
        yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(ranked, 1))


def test_trees_prune_and_find_what_all_products_show():
    random = np.random.default_rng(1)
    centres = random.normal(0, 400, (30, 6))
    vectors = np.floor(centres[random.integers(0, 30, 4000)] + random.normal(0, 4, (4000, 6)))
    ids = random.permutation(4000)
    asked = np.arange(0, 4000, 9)
    search = Search(vectors[asked], ids[asked], vectors, ids, 5)
    want = list(by_hand([(ids[a], vectors[a]) for a in asked], ids, vectors, 5))
    assert [j for *_, j, _ in want] == search.found.ravel().tolist()
    assert search.compared < 0.9 * len(asked) * len(ids)


def test_products_that_doubles_cannot_hold_are_exact():
    random = np.random.default_rng(3)
    vectors = 2.0 ** 28 + random.integers(0, 3, (300, 5))
    ids = np.arange(300)
    search = Search(vectors[:40], ids[:40], vectors, ids, 5)
    want = list(by_hand(list(zip(ids[:40], vectors.astype(np.int64))), ids, vectors.astype(np.int64), 5))
    assert search.found.ravel().tolist() == [j for *_, j, _ in want]
    assert search.scores.ravel().tolist() == [score for *_, score in want]


def test_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("petrolens.llm.vector_search.CANDIDATE_BLOCK", 40)
    monkeypatch.setattr("petrolens.llm.vector_search.QUERY_BLOCK", 7)
    random = np.random.default_rng(2)
    rows = [(i, random.integers(-2, 3, 4).astype(float).tolist(), "x") for i in range(150)]  # many ties
    odd = [(200, None, "x"), (201, [1.0, None, 0.0, 0.0], "x"), (202, [float("nan")] * 4, "x"), (203, [float("inf")] * 4, "x"), rows[0]]
    table = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, vector string"))
    found = highest_products(table.where("vec_id % 10 = 0"), table, k=5)
    scaled = {i: np.array(v) * 256 for i, v, _ in rows}
    want = by_hand([(i, v) for i, v in scaled.items() if i % 10 == 0], list(scaled), list(scaled.values()), 5)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert highest_products(table.limit(0), table.limit(0)).count() == 0
