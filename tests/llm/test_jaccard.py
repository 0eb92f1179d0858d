import itertools
import random
import re
import tracemalloc

import numpy as np

from carelake.llm import jaccard


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_brute_force(docs, size, percent):
    """(id, shingles, smallest id reachable) of every row."""
    sets = [shingles(text, size) for _, text in docs]
    group = list(range(len(docs)))
    for i, j in itertools.combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(docs, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(docs, sets, group)), key=repr)


def made_up_documents():
    """Chains and groups of near copies, made up for the test."""
    rng = random.Random(7)
    docs = []
    for base in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 12, 40, 90, 200]))]
        for _ in range(rng.choice([1, 2, 5, 25])):
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            docs.append(" ".join(words))
    common = " ".join(f"c{i}" for i in range(30))
    docs += [f"{common} {' '.join(f'x{n}y{i}' for i in range(20))}" for n in range(15)]
    docs += [None, "", " \n ", "one", "ONE", "one two", "É é", "a b c d e", "a b c d e", "x " * 5000]
    rng.shuffle(docs)
    return [(i * 3 % 101 + i // 101, text) for i, text in enumerate(docs)] + [(None, "one two"), (5, "zz yy xx")]


def test_components_equal_brute_force(spark):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    for size, percent in ((4, 85), (5, 80), (1, 50)):
        rows = jaccard.similar_documents(table, size=size, percent=percent).collect()
        got = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows), key=repr)
        assert got == by_brute_force(docs, size, percent)


def test_no_documents(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = made_up_documents()[:-1] + [(900, "solo text here"), (900, "solo text here")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "'x' AS set_id", "1 AS component")
    kept = jaccard.without_near_copies(table)
    assert kept.columns == table.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr)
    found = by_brute_force(docs, 5, 80)
    blank = [d for d in docs if not shingles(d[1], 5)]
    assert len(got) == len({c for _, n, c in found if n}) + len(blank)
    assert {d for d, _ in got} == {c for _, _, c in found}


def test_one_of_each_group_stays_when_ids_are_shared_or_missing(spark):
    # Made up for the test: two groups of near copies, whose ids do not tell them apart.
    texts = [" ".join(f"{group}{i}" for i in range(100)) + f" end{n}" for group in "ab" for n in range(3)]
    for ids in ([None] * 6, [7] * 6, [None, 7, 7, 7, None, None]):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id int, text string")
        kept = jaccard.without_near_copies(docs).collect()
        assert sorted(r["text"][0] for r in kept) == ["a", "b"]
        assert ids[1] is None or {r["doc_id"] for r in kept} == {7}


def test_sketches_differ_by_no_more_than_their_sets():
    rng = np.random.default_rng(4)
    for n, other in ((1, 1), (50, 3), (3000, 100), (3000, 3000)):
        a = np.unique(rng.integers(0, 2 ** 63, n).astype(np.uint64))
        b = np.union1d(a[other // 2:], rng.integers(0, 2 ** 63, other).astype(np.uint64))
        bits = np.unpackbits((jaccard._sketch(a) ^ jaccard._sketch(b)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_documents_without_ids_are_not_multiplied(spark):
    texts = [" ".join(f"g{n // 3}w{i}" for i in range(60)) + f" end{n}" for n in range(90)]  # groups of three
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id int, text string")
    join = jaccard._Join(docs.select("doc_id", "text").toDF("id", "text"), 5, 80)
    kept = join.scratch.keep
    sizes = {}

    def counted(df, name):
        out = kept(df, name)
        sizes[name] = out.count()
        return out

    join.scratch.keep = counted
    join.link(join.star(0), "first")
    assert 0 < sizes["texts-first"] <= 90 and sizes["links-first"] == 60


def test_texts_are_hashed_again_only_where_ids_are_shared(spark, monkeypatch):
    # Made up for the test: groups of three near copies.
    texts = [" ".join(f"g{n // 3}w{i}" for i in range(60)) + f" end{n}" for n in range(30)]
    hashed = []
    describe = jaccard.shingle_set
    for ids, again in ((range(30), False), ([n // 2 for n in range(30)], True)):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id int, text string")
        grouped = jaccard._grouped

        def first_grouped(*args):
            found = grouped(*args)
            hashed.clear()  # what follows decides which rows stay
            return found

        monkeypatch.setattr(jaccard, "_grouped", first_grouped)
        monkeypatch.setattr(jaccard, "shingle_set", lambda *args: hashed.append(args) or describe(*args))
        assert jaccard.without_near_copies(docs).count() == 10
        assert bool(hashed) == again
        monkeypatch.undo()


def test_repeated_shingles_are_counted_in_little_memory():
    values = np.random.default_rng(3).integers(0, 1_500_000, 1_000_000).astype(np.uint64)
    expected, counts = np.unique(values, return_counts=True)
    held = [values[:10], values[10:].copy()]
    tracemalloc.start()
    found, n = jaccard._repeated(held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == expected[counts > 1].tolist() and n.tolist() == counts[counts > 1].tolist()
    assert peak < 2.5 * values.nbytes
