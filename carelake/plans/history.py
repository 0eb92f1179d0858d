"""Reports on what a release changes, holds back or leaves out: late updates,
changes between versions, incomplete rows, specialties by primary slot, and
specialties that counties lack."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import code_to_string, pad_code, provider_name, provider_type, zip5
from carelake.operators.joins import bounded_broadcast
from carelake.operators.relational import drop_incomplete
from carelake.plans import marts
from carelake.plans.staging import stage_providers

# Columns that staging demands of each raw table.
REQUIRED_COLUMNS = {
    "npi_records": ("npi", "practice_state", "practice_postal_code"),
    "taxonomy_codes": ("code",),
    "zip_county_crosswalk": ("zip", "county"),
    "county_reference": ("fipscounty", "state"),
}


def late_update_report(raw: DataFrame, cutoff: dt.date) -> DataFrame:
    """Provider rows updated after the UTC day ``cutoff``, per state and day,
    with the providers among them and those that have no earlier row at all."""
    day = F.to_date(F.to_utc_timestamp("last_update_date", F.current_timezone()))
    rows = raw.select("npi", F.col("practice_state").alias("state"), day.alias("update_day"))
    late = F.coalesce(F.col("update_day") > F.lit(cutoff), F.lit(False))
    only_late = (rows.where("npi IS NOT NULL").groupBy("npi").agg(F.bool_and(late).alias("only_late"))
                 .where("only_late"))
    return (rows.where(late).join(only_late, "npi", "left").groupBy("state", "update_day")
            .agg(F.count("*").alias("late_rows"), F.count_distinct("npi").alias("providers"),
                 F.count_distinct(F.when(F.col("only_late"), F.col("npi"))).alias("providers_only_late")))


CHANGING = ("provider_type", "provider_name", "state", "zip_code", "taxonomy_code")


def provider_change_log(raw: DataFrame) -> DataFrame:
    """Each change of an attribute between a provider's successive versions.

    Versions are compared attribute by attribute, in the order of their update
    dates and, on one date, of their values. Only providers with several
    different versions, a few in a hundred, are sorted.
    """
    dated = raw.where(F.col("last_update_date").isNotNull())
    versions = drop_incomplete(dated, REQUIRED_COLUMNS["npi_records"]).select(
        code_to_string("npi").alias("provider_id"), F.col("last_update_date").alias("changed_at"),
        provider_type("entity_type_code").alias("provider_type"),
        provider_name("entity_type_code", "provider_first_name", "provider_last_name",
                      "provider_organization_name").alias("provider_name"),
        F.col("practice_state").alias("state"), zip5("practice_postal_code").alias("zip_code"),
        F.col("taxonomy_code_1").alias("taxonomy_code")).distinct()
    several = versions.groupBy("provider_id").count().where("count > 1").select("provider_id")
    pairs = (versions.join(several, "provider_id")
             .select("provider_id", "changed_at", F.inline(F.array(*[
                 F.struct(F.lit(c).alias("attribute"), F.col(c).alias("new_value")) for c in CHANGING]))).distinct())
    order = Window.partitionBy("provider_id", "attribute").orderBy("changed_at", F.asc_nulls_first("new_value"))
    before = F.lag(F.struct("new_value")).over(order)
    return (pairs.withColumn("before", before)
            .where(F.col("before").isNotNull() & ~F.col("before.new_value").eqNullSafe(F.col("new_value")))
            .select("provider_id", "attribute", "changed_at", F.col("before.new_value").alias("old_value"), "new_value"))


def incomplete_rows(raw: DataFrame, required) -> DataFrame:
    """Rows that lack a required column, with the names of those they lack."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return raw.withColumn("missing_columns", missing).where("missing_columns <> ''")


def quarantine_incomplete_rows(raw: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Store the rows that staging drops, one table per input under ``location``,
    and count them by what they lack."""
    reports = []
    for name, required in REQUIRED_COLUMNS.items():
        path = f"{location.rstrip('/')}/{name}"
        rows = incomplete_rows(raw[name], required)
        rows.write.mode("overwrite").parquet(path)
        stored = raw[name].sparkSession.read.schema(rows.schema).parquet(path)
        reports.append(stored.groupBy("missing_columns").agg(F.count("*").alias("rejected_rows"))
                       .select(F.lit(name).alias("dataset"), "missing_columns", "rejected_rows"))
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    return report


def specialty_by_primary_slot(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The specialty distribution by each provider's flagged primary code, beside
    the one by slot 1 that the marts use."""
    flagged = F.coalesce(*[F.when(F.col(f"taxonomy_switch_{n}") == "Y", F.col(f"taxonomy_code_{n}")) for n in (1, 2, 3)],
                         F.col("taxonomy_code_1"))
    keys = ["state", "specialty_classification", "specialty_name"]

    def side(providers: DataFrame, count: str, zips: str, *others: str) -> DataFrame:
        found = marts.specialty_distribution(stage_providers(providers), taxonomy, sort=False)
        return found.select(*keys, F.col("provider_count").alias(count), F.col("zip_codes_covered").alias(zips),
                            *[F.lit(0).cast("long").alias(c) for c in others])

    measures = ("provider_count", "zip_codes_covered", "slot1_provider_count", "slot1_zip_codes_covered")
    both = (side(raw.withColumn("taxonomy_code_1", flagged), *measures)
            .unionByName(side(raw, *measures[2:], *measures[:2])))
    return (both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
            .withColumn("change", F.col("provider_count") - F.col("slot1_provider_count")))


def specialty_access_gaps(providers: DataFrame, taxonomy: DataFrame, zip_county: DataFrame,
                          census: DataFrame) -> DataFrame:
    """For every state and specialty classification, the state's counties and how
    many of them have no provider of that classification."""
    counties = census.select(F.col("state_abbr").alias("state"), pad_code("county_fips").alias("county_fips")).distinct()
    classes = (taxonomy.where("classification IS NOT NULL")
               .select("taxonomy_code", F.col("classification").alias("specialty_classification")).distinct())
    served = (providers.select("zip_code", "taxonomy_code").distinct()
              .join(bounded_broadcast(zip_county.select("zip_code", "county_fips")), "zip_code")
              .join(bounded_broadcast(classes), "taxonomy_code")
              .select("county_fips", "specialty_classification").distinct())
    having = (counties.join(served, "county_fips").groupBy("state", "specialty_classification")
              .agg(F.count("*").alias("having")))
    names = classes.agg(F.collect_set("specialty_classification")).scalar()
    pairs = (counties.groupBy("state").agg(F.count("*").alias("counties"))
             .withColumn("names", names).select("state", "counties", F.explode("names").alias("specialty_classification")))
    return (pairs.join(having, ["state", "specialty_classification"], "left")
            .select("state", "specialty_classification", "counties",
                    (F.col("counties") - F.coalesce("having", F.lit(0))).alias("counties_without")))


def registry_growth(raw: DataFrame) -> DataFrame:
    """New providers per practice state and UTC month, without gaps, from the
    state's first month to the last month in which anyone joined any state.

    A provider joins a state in the month of the earliest enumeration date among
    its rows there; rows without id, state or date don't count. With each month
    stand the providers new in the twelve months up to it, and all so far.
    """
    day = F.to_utc_timestamp("enumeration_date", F.current_timezone())
    joined = (raw.dropna(subset=["npi", "practice_state", "enumeration_date"])
              .groupBy(F.col("practice_state").alias("state"), "npi").agg(F.min(day).alias("day"))
              .groupBy("state", F.to_date(F.trunc("day", "month")).alias("month")).agg(F.count("*").alias("joined")))
    last = joined.select(F.max("month")).scalar()
    months = (joined.groupBy("state").agg(F.min("month").alias("first")).withColumn("last", last)
              .select("state", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    so_far = Window.partitionBy("state").orderBy("month")  # a row per month
    new = F.coalesce("joined", F.lit(0))
    return (months.join(joined, ["state", "month"], "left")
            .select("state", "month", new.alias("new_providers"),
                    F.sum(new).over(so_far.rowsBetween(-11, 0)).alias("new_in_year"),
                    F.sum(new).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("total_providers")))
