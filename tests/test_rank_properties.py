"""Distributed ranks and positions against Python sorting on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.operators.ordering import rank_within_groups, sort_rows

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]),
              st.one_of(st.none(), st.integers(min_value=-3, max_value=3).map(float))),
    min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_ranks_follow_sorted_order(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = rank_within_groups(df, "g", "v", partitions=4).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["rank"], r["v"]))
    for g, ranked in by_group.items():
        expected = sorted((v for gg, v in rows if gg == g), key=lambda v: (v is None, v or 0.0))
        assert [v for _, v in sorted(ranked)] == expected
        assert sorted(k for k, _ in ranked) == list(range(1, len(expected) + 1))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_positions_cover_one_to_n(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    out = sort_rows(df, [F.asc_nulls_last("g"), F.desc_nulls_last("v")], position="position",
                    partitions=3).collect()
    assert [r["position"] for r in out] == list(range(1, len(rows) + 1))
    keys = [((r["g"] is None, r["g"] or ""), (r["v"] is None, -(r["v"] or 0.0))) for r in out]
    assert keys == sorted(keys)
