"""Operators against brute-force versions on small rows the tests build,
including a hot group that holds most rows, NULLs and ties."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from carelake.operators import aggregates, joins, ordering
from carelake.plans import profiling
from tests.compare import normalized, plan_text, spark_rows


def skewed_rows(n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        weight = rnd.choice([None, 0.0, 0.5, 0.5, 1.0, rnd.random()])
        tie = rnd.choice([None, "x", "y", "z"])
        rows.append((group, weight, tie, i))
    return rows


SCHEMA = "g string, w double, t string, id bigint"


def brute_first(rows, null_weight_first):
    best = {}
    for g, w, t, i in rows:
        if null_weight_first:
            key = (w is not None, -(w or 0.0), t is None, t or "")
        else:
            key = (w is None, -(w or 0.0), t is None, t or "")
        if g not in best or key < best[g][0]:
            best[g] = (key, (g, w, t))
    return {g: v[1] for g, v in best.items()}


def test_first_per_group_matches_brute_force(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = aggregates.first_per_group(df, ["g"], "w", "t", columns=["w", "t"]).collect()
    expected = brute_first(rows, null_weight_first=True)
    assert {r["g"]: (r["g"], r["w"], r["t"]) for r in got} == expected


def test_top_row_per_key_ranks_null_weights_last(spark):
    rows = [r for r in skewed_rows() if r[2] is not None]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = ordering.top_row_per_key(df, ["g"], [F.desc_nulls_last("w"), F.asc_nulls_last("t")])
    expected = brute_first(rows, null_weight_first=False)
    assert {r["g"]: (r["g"], r["w"], r["t"]) for r in got.collect()} == expected


def test_sort_rows_positions_match_a_full_sort(spark):
    rows = skewed_rows(900)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    order = [F.asc_nulls_last("g"), F.desc_nulls_last("w"), F.asc_nulls_last("id")]
    got = ordering.sort_rows(df, order, position="position", partitions=6).collect()
    pdf = pd.DataFrame(rows, columns=["g", "w", "t", "id"])
    pdf["_g"] = pdf["g"].isna()
    pdf["_w"] = pdf["w"].isna()
    pdf = pdf.sort_values(["_g", "g", "_w", "w", "id"], ascending=[True, True, True, False, True])
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
    assert [r["id"] for r in got] == list(pdf["id"])


def test_rank_within_groups_with_a_hot_group(spark):
    rows = [("hot" if i % 4 else "cold", float(i % 37)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    ranked = ordering.rank_within_groups(df, "g", "v", partitions=8)
    got = ranked.groupBy("g").agg(F.min("rank"), F.max("rank"), F.count(F.lit(1)),
                                  F.count_distinct("rank")).collect()
    for g, lo, hi, n, distinct in got:
        assert (lo, hi, distinct) == (1, n, n)
    # Ranks follow value order inside each group.
    bad = ranked.alias("a").join(ranked.alias("b"), (F.col("a.g") == F.col("b.g"))
                                 & (F.col("a.rank") < F.col("b.rank"))
                                 & (F.col("a.v") > F.col("b.v")))
    assert bad.filter(F.col("a.rank") + 1 == F.col("b.rank")).count() == 0


def test_describe_table_exact_quartiles(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, rnd.randint(-50, 50)]), rnd.random()) for _ in range(501)]
    df = spark.createDataFrame(rows, "a bigint, b double")
    got = {r["column_name"]: r for r in profiling.describe_table(df, exact=True).collect()}
    for name, idx in (("a", 0), ("b", 1)):
        values = sorted(v[idx] for v in rows if v[idx] is not None)
        n = len(values)
        r = got[name]
        assert r["count"] == n and r["null_count"] == len(rows) - n
        assert math.isclose(r["mean"], float(np.mean(values)), rel_tol=1e-9)
        assert math.isclose(r["std"], float(np.std(values, ddof=1)), rel_tol=1e-9)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[col] == values[math.floor((n - 1) * p + 0.5)]
        assert (r["min"], r["max"]) == (values[0], values[-1])


def test_describe_table_approx_ranks_within_tolerance(spark):
    rows = [(float(i % 997),) for i in range(5000)]
    df = spark.createDataFrame(rows, "v double")
    r = profiling.describe_table(df, exact=False).first()
    values = sorted(v[0] for v in rows)
    for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        exact_index = math.floor((len(values) - 1) * p + 0.5)
        lo = values[max(0, exact_index - 50)]
        hi = values[min(len(values) - 1, exact_index + 50)]
        assert lo <= r[col] <= hi


def test_summarize_table_exact_interpolates(spark):
    rows = [(1, "b"), (2, "a"), (4, None), (None, "c"), (10, "a")]
    df = spark.createDataFrame(rows, "x bigint, s string")
    got = {r["column_name"]: r for r in profiling.summarize_table(df, exact=True).collect()}
    x = got["x"]
    assert (x["column_type"], x["min"], x["max"], x["distinct_count"], x["count"]) == ("bigint", "1", "10", 4, 5)
    assert (x["q25"], x["q50"], x["q75"]) == (1.75, 3.0, 5.5)
    assert x["null_percentage"] == 20.0
    s = got["s"]
    assert (s["min"], s["max"], s["distinct_count"], s["avg"], s["q50"]) == ("a", "c", 3, None, None)


def test_aggregates_survive_repartitioning(spark):
    rows = skewed_rows()
    base = spark.createDataFrame(rows, SCHEMA)
    for parts in (1, 4, 9):
        df = base.repartition(parts)
        got = spark_rows(aggregates.distinct_count(df, ["g"], {"n_t": "t", "n_w": "w"}))
        pdf = pd.DataFrame(rows, columns=["g", "w", "t", "id"])
        expected = normalized(
            (None if isinstance(g, float) else g, int(grp["t"].nunique()), int(grp["w"].nunique()))
            for g, grp in pdf.groupby("g", dropna=False))
        assert got == expected
        counted = spark_rows(aggregates.group_count(df, ["g"]))
        assert sum(c for _, c in counted) == len(rows)


def test_rank_splits_a_value_shared_by_a_third_of_rows(spark):
    rows = [("g", 7.0 if i % 3 == 0 else float(i)) for i in range(3000)]
    ranked = ordering.rank_within_groups(spark.createDataFrame(rows, "g string, v double"), "g", "v",
                                         partitions=6)
    sizes = [r[1] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 1000
    assert ranked.select(F.max("rank")).first()[0] == 3000


def test_sort_rows_splits_equal_keys(spark):
    rows = [("CA" if i % 3 else "NY", None, None, i) for i in range(1200)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = ordering.sort_rows(df, [F.asc_nulls_last("g"), F.asc_nulls_last("t")], position="position",
                             partitions=4)
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 400
    assert sorted(r["position"] for r in out.collect()) == list(range(1, 1201))


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from carelake.operators.joins import bounded_broadcasts
    from tests.compare import plan_text

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(1000).withColumn("k", F.col("id") % 10)
        small = spark.createDataFrame([(i, "x" * 10) for i in range(10)], "k bigint, v string")
        wide = spark.createDataFrame([(i, "x" * 5000) for i in range(10)], "k bigint, v string")
        ok, too_wide, too_many = bounded_broadcasts(small, wide, small, max_rows=100, max_bytes=10_000)
        assert "BroadcastHashJoin" in plan_text(fact.join(ok, "k"))
        assert "BroadcastHashJoin" not in plan_text(fact.join(too_wide, "k"))
        (too_many,) = bounded_broadcasts(small, max_rows=5)
        assert "BroadcastHashJoin" not in plan_text(fact.join(too_many, "k"))
        assert fact.join(too_many, "k").count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_broadcast_check_counts_what_arrays_hold(spark):
    lookup = spark.range(3).selectExpr("id", "sequence(1, 1000) AS numbers", "array(repeat('x', 20000), NULL) AS texts")
    for column, held in (("id", 0), ("numbers", 3 * 16_000), ("texts", 3 * 20_000)):
        part = lookup.select(column)
        assert "broadcast" in plan_text(joins.bounded_broadcast(part, max_bytes=held + 500), "extended")
        assert "broadcast" not in plan_text(joins.bounded_broadcast(part, max_bytes=held), "extended")
