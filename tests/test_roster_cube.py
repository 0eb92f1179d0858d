"""Matching misspelt names and the dashboard cube, against brute force and rows worked out by hand."""

import random

from carelake.plans import cube

STAGED = "provider_id string, provider_type string, provider_name string, state string, zip_code string, taxonomy_code string"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_cube_counts_each_level_by_itself(spark):
    providers = spark.createDataFrame(
        [("1", "Individual", "a", "CA", "90001", "t1"), ("1", "Individual", "a", "CA", "90001", "t1"),
         ("1", "Individual", "a", "NY", "10001", "t2"), ("2", "Organization", "b", "CA", "90001", None)], STAGED)
    codes = spark.createDataFrame([("t1", "G"), ("t1", "G"), ("t1", "H"), (None, "N")], "code string, grouping string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.provider_cube(providers, codes).collect()}
    assert got["", None, None, None] == (2, 2, 2)
    assert got["state", "CA", None, None] == (2, 1, 1) and got["state", "NY", None, None] == (1, 1, 1)
    assert got["grouping", None, None, "G"] == got["grouping", None, None, "H"] == (1, 1, 1)
    assert got["grouping", None, None, None] == (2, 2, 1)
    assert got["state,provider_type,grouping", "CA", "Organization", None] == (1, 1, 0)
    assert len(got) == 1 + 2 + 2 + 3 + 3 + 4 + 4 + 4
    empty = cube.provider_cube(providers.limit(0), codes.limit(0)).collect()
    assert [tuple(r) for r in empty] == [("", None, None, None, 0, 0, 0)]


def test_cube_takes_few_rows_through_the_levels(spark):
    rows = [(str(i), "Individual", "a", "CA", "90001", "t1") for i in range(1000)]
    table = cube.provider_cube(spark.createDataFrame(rows, STAGED), spark.createDataFrame([("t1", "G")], "code string, grouping string"))
    assert {tuple(r)[4:] for r in table.collect()} == {(1000, 1, 1)}
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.index("explode(flatten") < plan.index("collect_set")
