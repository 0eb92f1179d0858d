"""Jobs without a SQL statement, checked against brute-force computations on
the small and odd tables."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from carelake import jobs


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def test_head_rows_returns_rows_of_the_table(spark, odd_dir):
    cols = ["npi", "entity_type_code", "provider_organization_name", "provider_last_name",
            "provider_first_name", "practice_state", "practice_postal_code", "taxonomy_code_1"]
    got = jobs.head_rows_job(spark, odd_dir).collect()
    assert len(got) == 5
    table = load(odd_dir, "npi_records")[cols]
    counts = table.astype(object).where(table.notna(), None).apply(tuple, axis=1).value_counts()
    for row, n in pd.Series([tuple(r) for r in got]).value_counts().items():
        assert counts.get(row, 0) >= n


def test_summarize_table_approx_is_within_tolerance(spark, odd_dir):
    table = load(odd_dir, "npi_records")
    got = {r["column_name"]: r for r in jobs.summarize_table_approx_job(spark, odd_dir).collect()}
    assert list(got) == list(table.columns)
    n = len(table)
    for name in table.columns:
        r = got[name]
        col = table[name]
        values = col.dropna()
        assert r["count"] == n
        assert r["null_percentage"] == round(100.0 * col.isna().sum() / n * 100) / 100
        exact_distinct = values.nunique()
        assert abs(r["distinct_count"] - exact_distinct) <= 0.05 * exact_distinct
        if name == "npi" or str(col.dtype).startswith("datetime"):
            epoch = pd.Timestamp("1970-01-01", tz="UTC")
            nums = (values.astype("int64") if name == "npi"
                    else (values - epoch) // pd.Timedelta(microseconds=1)).astype(float).sort_values()
            assert math.isclose(r["avg"], float(nums.mean()), rel_tol=1e-9)
            assert math.isclose(r["std"], float(nums.std(ddof=1)), rel_tol=1e-9)
            arr = nums.to_numpy()
            for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                lo = arr[max(0, int(p * len(arr) - 0.01 * len(arr)))]
                hi = arr[min(len(arr) - 1, int(math.ceil(p * len(arr) + 0.01 * len(arr))))]
                assert lo <= r[key] <= hi
        else:
            assert r["avg"] is None and r["q50"] is None
            assert r["min"] == min(values) and r["max"] == max(values)


def test_describe_table_approx_counts_are_exact(spark, sf_small):
    table = load(sf_small, "npi_records")
    got = {r["column_name"]: r for r in jobs.describe_table_approx_job(spark, sf_small).collect()}
    for name in ("npi", "enumeration_date", "last_update_date", "deactivation_date"):
        assert got[name]["count"] == table[name].notna().sum()
        assert got[name]["null_count"] == table[name].isna().sum()
    npi = table["npi"].dropna().astype(float)
    assert got["npi"]["min"] == npi.min() and got["npi"]["max"] == npi.max()
    assert np.isclose(got["npi"]["mean"], npi.mean(), rtol=1e-9)
