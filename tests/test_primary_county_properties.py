"""The two primary-county rules against a brute-force Python version on
generated crosswalk rows with NULL codes and ratios, ties and long codes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.plans import cleaning, staging
from tests.compare import normalized, spark_rows

codes = st.one_of(st.none(), st.sampled_from([501, 2139, 2140, 90001, 1234567, 1234599, 6037]))
ratios = st.one_of(st.none(), st.sampled_from([0.0, 0.25, 0.5, 1.0]))
crosswalks = st.lists(st.tuples(codes, codes, ratios), min_size=0, max_size=25)


def pad(v):
    return None if v is None else str(v).rjust(5, "0")[:5]


def fill(v):
    return None if v is None else str(v).rjust(5, "0")


def staged_brute(rows):
    best = {}
    for z, c, r in rows:
        zc, cc = pad(z), pad(c)
        if zc is None or cc is None:
            continue
        key = (r is None, -(r or 0.0), cc)
        if zc not in best or key < best[zc][0]:
            best[zc] = (key, cc)
    return normalized((z, v[1]) for z, v in best.items())


def cleaned_brute(rows):
    best = {}
    for z, c, r in rows:
        zc, cc = fill(z), fill(c)
        key = (r is not None, -(r or 0.0), cc is None, cc or "")
        if zc not in best or key < best[zc][0]:
            best[zc] = (key, cc)
    return normalized((z, v[1]) for z, v in best.items())


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=crosswalks)
def test_both_rules_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "zip bigint, county bigint, res_ratio double").repartition(3)
    assert spark_rows(staging.stage_zip_county(df).select("zip_code", "county_fips")) == staged_brute(rows)
    assert spark_rows(cleaning.clean_zip_county(df)) == cleaned_brute(rows)
