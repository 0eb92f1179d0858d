"""Providers shared over all counties of their ZIP, in whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import pad_code


def county_weights(crosswalk: DataFrame) -> DataFrame:
    """Each ZIP's counties with their part of it, by residential ratio.

    A repeated ZIP and county counts once, with its highest ratio; NULL ratios
    are 0. The counties of a ZIP have equal parts if all its ratios are 0.
    """
    ratios = (crosswalk.select(pad_code("zip").alias("zip_code"), pad_code("county").alias("county_fips"),
                               F.coalesce(F.col("res_ratio").cast("double"), F.lit(0.0)).alias("ratio"))
              .dropna(subset=["zip_code", "county_fips"])
              .groupBy("zip_code", "county_fips").agg(F.max("ratio").alias("ratio")))
    zips = Window.partitionBy("zip_code")  # a few counties each
    total = F.sum("ratio").over(zips)
    part = F.when(total > 0, F.col("ratio") / total).otherwise(1 / F.count("*").over(zips))
    return ratios.select("zip_code", "county_fips", part.alias("part"))


def providers_shared_over_counties(providers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Staged provider rows per state and county, where ZIPs span counties.

    ``expected_providers`` adds up the counties' parts of each ZIP's providers.
    ``providers`` makes that whole by largest remainders: each county has its
    number rounded down, and the rows still missing in the state go to the
    counties with the largest fractions (to nine decimals; ties to the lowest
    code). So a state's rows add up to its providers. Those whose ZIP is not in
    the crosswalk are a row with a NULL county. Providers are counted per state
    and ZIP before anything is joined.
    """
    per_zip = providers.groupBy("state", "zip_code").agg(F.count("*").alias("rows"))
    shares = (per_zip.join(county_weights(crosswalk), "zip_code", "left")
              .groupBy("state", "county_fips")
              .agg(F.sum(F.col("rows") * F.coalesce("part", F.lit(1.0))).alias("expected_providers"))
              .where("expected_providers > 0"))
    # Sums of parts miss whole numbers by rounding errors.
    exact = F.round("expected_providers", 9)
    known = F.col("county_fips").isNotNull()
    state = Window.partitionBy("state", known)  # a row per county
    missing = F.round(F.sum("expected_providers").over(state)).cast("bigint") - F.sum("whole").over(state)
    place = F.row_number().over(state.orderBy(F.desc("fraction"), "county_fips"))
    return (shares.withColumn("whole", F.floor(exact))
            .withColumn("fraction", F.round(exact - F.col("whole"), 9))
            .select("state", "county_fips", "expected_providers",
                    (F.col("whole") + (place <= missing).cast("bigint")).alias("providers")))
