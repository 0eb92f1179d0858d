import math

import numpy as np

from carelake.llm import vector_codes


def by_brute_force(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks with plain Python integers."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            of = [nearest(v[p], book)[1] for v in cut]
            for k in range(len(book)):
                members = [v[p] for v, c in zip(cut, of) if c == k]
                if members:
                    book[k] = [sum(xs) // len(members) for xs in zip(*members)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), label)
            for (i, _, label), f in zip(kept, found)}, books


def made_up_vectors(n, width):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(5, width))
    vectors = (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, width)) * rng.choice([0, 0.01, 0.5], (n, 1))) / 4
    rows = [(i * 7919 % 100_003, v.astype(np.float32).tolist(), int(i % 3) or None) for i, v in enumerate(vectors)]
    return rows + [(200_000, None, 1), (-1, [float("nan")] * width, 1), (-2, [None] + [0.5] * (width - 1), 1),
                   (-3, [float("inf")] * width, None)]


def test_codes_equal_brute_force(spark):
    for n, width in ((700, 16), (9, 8), (40, 24)):
        rows = made_up_vectors(n, width)
        table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3)
        found = vector_codes.compress(table)
        expected, books = by_brute_force(rows)
        assert found.codebooks.tolist() == books
        got = {r["id"]: r for r in vector_codes.with_label_error(found.codes).collect()}
        assert {i: (r["code"], r["error"], r["label"]) for i, r in got.items()} == expected
        for i, r in got.items():
            assert r["label_error"] == sum(e for _, e, label in expected.values() if label == r["label"])


def test_trees_find_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(2)
    for n, k, width, spread in ((1, 1, 1, 3), (500, 16, 2, 4), (500, 13, 3, 1000), (2000, 200, 2, 30), (300, 16, 8, 1)):
        points = rng.integers(-spread, spread + 1, (n, width))
        entries = rng.integers(-spread, spread + 1, (k, width))
        codes, sums, counts = vector_codes.nearest_entries(points, entries)
        far = ((points[:, None] - entries[None]) ** 2).sum(2)
        assert codes.tolist() == far.argmin(1).tolist()
        assert counts.tolist() == np.bincount(codes, minlength=k).tolist()
        assert all((sums[c] == points[codes == c].sum(0)).all() for c in range(k))


def test_odd_vectors(spark, odd_dir):
    schema = "vec_id bigint, embedding array<double>, label string, code int"
    assert vector_codes.compress(spark.createDataFrame([], schema)).codes.count() == 0
    rows = [(1, [], "a", 0), (None, [1e300] * 8, "a", 0), (None, [-1e300] * 8, None, 0), (5, [0.1] * 7, "b", 0), (5, [0.1] * 16, "b", 0)]
    found = vector_codes.compress(spark.createDataFrame(rows, schema))
    assert found.codes.collect()[0]["error"] == 0 and found.codebooks.shape == (8, 1, 2)
    found = vector_codes.compress(spark.createDataFrame(rows[:4], schema))
    assert sorted(r["error"] for r in found.codes.collect()) == [0, 0]
    odd = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    coded = vector_codes.with_label_error(vector_codes.compress(odd).codes)
    assert coded.count() == odd.where("embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)").count()
