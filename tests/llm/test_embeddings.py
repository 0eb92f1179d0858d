import numpy as np

from carelake.llm import embeddings


def by_brute_force(rows, least):
    usable = [label is not None and bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
              for _, v, label in rows]
    links = [[j for j, (_, w, other) in enumerate(rows)
              if i != j and usable[i] and usable[j] and other == label and len(v) == len(w)
              and np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)) >= least] for i, (_, v, label) in enumerate(rows)]
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        first = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((vec_id, len(links[i]), first, vec_id == first))
    return sorted(out, key=repr)


def made_up_vectors():
    rng = np.random.default_rng(3)
    rows = []
    for group in range(40):
        base = rng.normal(size=16)
        for _ in range(rng.integers(1, 12)):
            base = base + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.12, 0.2])
            rows.append((base.astype(np.float32).astype(float).tolist(), int(group % 3)))
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1),
             ([1.0] * 16, None), ([1.0] * 16, None), ([1.0, 1.0], 0), ([2.0, 2.0], 0), ([float("inf")] * 16, 2)]
    return [(i * 7 % 1000, v, label) for i, (v, label) in enumerate(rows)] + [(None, *rows[0]), (0, *rows[0])]


def test_links_equal_brute_force_in_one_and_many_tiles(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    for block in (4096, 16):
        out = embeddings.near_duplicates(table, block=block).collect()
        assert sorted((tuple(r) for r in out), key=repr) == by_brute_force(rows, 0.98)
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_no_pair_is_lost_by_quantising():
    rng = np.random.default_rng(5)
    for width in (3, 64, 1500):
        vectors = np.repeat(rng.normal(size=(30, width)), 10, axis=0)
        vectors += rng.normal(size=vectors.shape) * rng.choice([0.01, 0.1, 0.2], size=(300, 1))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= 0.98, 1))
        found = {p for a, b in embeddings.possible_pairs(vectors, 0, 0.98) for p in zip(a.tolist(), b.tolist())}
        assert set(zip(i.tolist(), j.tolist())) <= found
