"""Vector codes against plain nearest-entry search."""

import numpy as np

from runlens.llm.vector_codes import compress_vectors, nearest_entries


def test_search_equals_a_full_scan_with_ties():
    draw = np.random.default_rng(1)
    for spread, width in ((2, 1), (3, 4), (200, 4)):
        entries, points = draw.integers(-spread, spread, (40, width)), draw.integers(-spread, spread, (500, width))
        every = ((points[:, None] - entries[None]) ** 2).sum(2)
        best, distance = nearest_entries(points, entries)
        assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()


SCHEMA = "vec_id long, embedding array<double>, code string, c0 string"


def test_codes_lead_back_to_near_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(0, 0.2, (300, 32)), 3)
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    odd = [(900, None, "x", "y"), (901, [float("nan")] * 32, "x", "y"), (902, [None] * 32, "x", "y"), (903, [0.5], "x", "y"), (904, [], "x", "y"), (905, [1e300] * 32, "x", "y")]
    coded, books = compress_vectors(spark.createDataFrame(rows + odd + rows[:1], SCHEMA).repartition(5))
    found = coded.collect()
    assert coded.columns == ["vec_id", "c0", "code", "error"] and sorted(r.vec_id for r in found) == [0, *range(300), 905]
    for row in found:
        if row.vec_id < 300:
            back = np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(row.code))])
            assert ((np.floor(vectors[row.vec_id] * 256) - back) ** 2).sum() == row.error


def test_empty_table(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books == []
