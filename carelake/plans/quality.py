"""Data-quality jobs: the 22 mart tests, cross-checks between marts, and
lookups whose repeated keys or missing codes distort the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.checks import check_relationship, check_unique
from carelake.operators.joins import bounded_broadcast, bounded_broadcasts
from carelake.plans.marts import as_rollup

# The mart tests: not-null columns per mart, then the other checks.
NOT_NULL_TESTS = (
    ("mart_providers_by_state", ("state", "total_providers", "individual_providers",
                                 "organization_providers", "pct_individual")),
    ("mart_providers_by_county", ("state", "county_fips", "total_providers")),
    ("mart_provider_directory", ("provider_id", "state")),
    ("mart_providers_by_geography", ("state", "county_fips", "total_providers")),
    ("mart_specialty_distribution", ("state", "specialty_classification", "provider_count")),
    ("mart_provider_summary", ("total_providers", "total_states")),
)
PCT_RANGE = (0, 100)


def _report_rows(table: str, measures: list[tuple[str, str, Column]], df: DataFrame) -> DataFrame:
    """One aggregate pass over ``df`` giving a (table, column, check, failures) row per measure."""
    agg = df.agg(*[m.alias(f"_m{i}") for i, (_, _, m) in enumerate(measures)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(check).alias("check_name"), F.col(f"_m{i}").cast("long").alias("failures"))
        for i, (col, check, _) in enumerate(measures)])))


def quality_report(marts: Mapping[str, DataFrame], staged_zip_county: DataFrame) -> DataFrame:
    """Run the 22 mart tests and report failures per test; a test passes at 0.

    Not-null, range and no-zero tests share one aggregate pass per mart; the
    unique and relationship tests count what their checks return.
    """
    parts = []
    for table, columns in NOT_NULL_TESTS:
        measures = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in columns]
        if table == "mart_providers_by_state":
            lo, hi = PCT_RANGE
            pct = F.col("pct_individual")
            total = F.col("total_providers")
            measures.append(("pct_individual", "accepted_range",
                             F.count_if((pct < lo) | (pct > hi))))
            measures.append(("total_providers", "no_zero_providers",
                             F.count_if(total.isNull() | (total == 0))))
        parts.append(_report_rows(table, measures, marts[table]))
    unique = check_unique(marts["mart_providers_by_state"], "state")
    parts.append(unique.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("mart_providers_by_state").alias("table_name"), F.lit("state").alias("column_name"),
        F.lit("unique").alias("check_name"), "failures"))
    orphans = check_relationship(marts["mart_providers_by_county"], "county_fips",
                                 staged_zip_county, "county_fips")
    parts.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("mart_providers_by_county").alias("table_name"),
        F.lit("county_fips").alias("column_name"),
        F.lit("relationships").alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def mart_invariants(summary: DataFrame, by_state: DataFrame, directory: DataFrame,
                    staged_providers: DataFrame, by_county: DataFrame, by_geography: DataFrame,
                    staged_zip_county: DataFrame) -> DataFrame:
    """Four cross-checks; each row has both sides and whether they agree.

    Every side is a one-row aggregate; they are combined by a union and a
    grouped pivot rather than a join. ``staged_providers`` may be given as their
    rollup.
    """
    def side(df: DataFrame, invariant: str, which: str, measure: Column) -> DataFrame:
        return df.agg(F.coalesce(measure.cast("long"), F.lit(0)).alias("value")).select(
            F.lit(invariant).alias("invariant"), F.lit(which).alias("side"), "value")

    sides = [
        side(by_state, "state_totals_match_summary", "left", F.sum("total_providers")),
        side(summary, "state_totals_match_summary", "right", F.sum("total_providers")),
        side(directory, "directory_matches_staging", "left", F.count(F.lit(1))),
        side(as_rollup(staged_providers), "directory_matches_staging", "right", F.sum("rows")),
        side(by_county, "county_matches_geography", "left", F.sum("total_providers")),
        side(by_geography, "county_matches_geography", "right", F.sum("total_providers")),
        side(staged_zip_county, "zip_county_unique", "left", F.count(F.lit(1))),
        side(staged_zip_county, "zip_county_unique", "right", F.count_distinct("zip_code")),
    ]
    union = sides[0]
    for s in sides[1:]:
        union = union.unionByName(s)
    pivot = union.groupBy("invariant").agg(
        F.max(F.when(F.col("side") == "left", F.col("value"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("value"))).alias("right_value"))
    return pivot.withColumn("holds", F.col("left_value").eqNullSafe(F.col("right_value")))


def primary_county_rule_diff(cleaned: DataFrame, staged: DataFrame) -> DataFrame:
    """ZIPs (exact text) where the cleaning rule and the staging rule disagree.

    A NULL county and a county differ; a ZIP present on one side only is
    reported with NULL for the other.
    """
    a = cleaned.select("zip_code", F.col("county_fips").alias("clean_county_fips"))
    b = staged.select("zip_code", F.col("county_fips").alias("staged_county_fips"))
    both = a.join(b, "zip_code", "full_outer")
    return both.filter(F.col("zip_code").isNotNull()
                       & ~F.col("clean_county_fips").eqNullSafe(F.col("staged_county_fips")))


def lookup_key_duplicates(staged_taxonomy: DataFrame, staged_census: DataFrame) -> DataFrame:
    """Keys repeated in the specialty or county lookup, with how many rows hold
    each key and how many of those rows are distinct."""
    def repeated(df: DataFrame, lookup: str, key: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in df.columns])
        return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("occurrences"),
                     F.count_distinct(row).alias("distinct_rows"))
                .filter(F.col("occurrences") >= 2)
                .select(F.lit(lookup).alias("lookup"), "key_value", "occurrences", "distinct_rows"))

    return (repeated(staged_taxonomy, "taxonomy", "taxonomy_code")
            .unionByName(repeated(staged_census, "census", "county_fips")))


def unknown_taxonomy_codes(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Provider specialty codes missing from the code list, with how many
    provider rows and states use each."""
    known = taxonomy.select("taxonomy_code").filter(F.col("taxonomy_code").isNotNull()).distinct()
    unknown = (as_rollup(providers).select("taxonomy_code", "state", "rows")
               .filter(F.col("taxonomy_code").isNotNull())
               .join(bounded_broadcast(known), "taxonomy_code", "left_anti"))
    return unknown.groupBy("taxonomy_code").agg(
        F.sum("rows").alias("provider_rows"), F.count_distinct("state").alias("states"))


def state_spelling_report(providers_raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Every practice-state spelling in the provider release, with its rows and
    the canonical state code it stands for.

    Codes and full names are learned from the county list (its ``state`` and
    ``state_name`` columns), not from a fixed table. ``issue`` is 'ok' for a
    known code as written, 'case_or_blanks' when only case or edge blanks
    differ, 'full_name' for a state name, 'unknown' when nothing matches (for
    example military or placeholder codes), and 'missing' for NULL.
    Spellings are counted with a partial aggregation before the small,
    size-checked lookups are joined.
    """
    codes = (counties.filter(F.col("state").isNotNull())
             .select(F.col("state").alias("_code")).distinct())
    names = (counties.filter(F.col("state").isNotNull() & F.col("state_name").isNotNull())
             .groupBy(F.upper(F.trim(F.col("state_name"))).alias("_name"))
             .agg(F.min("state").alias("_name_code")))
    spellings = (providers_raw.groupBy("practice_state").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("_clean", F.upper(F.trim(F.col("practice_state")))))
    exact_codes, clean_codes, named = bounded_broadcasts(
        codes.select(F.col("_code").alias("practice_state"), F.lit(True).alias("_exact")),
        codes.select(F.col("_code").alias("_clean"), F.lit(True).alias("_clean_ok")),
        names.select(F.col("_name").alias("_clean"), "_name_code"))
    joined = (spellings.join(exact_codes, "practice_state", "left")
              .join(clean_codes, "_clean", "left")
              .join(named, "_clean", "left"))
    s = F.col("practice_state")
    issue = (F.when(s.isNull(), F.lit("missing"))
             .when(F.col("_exact").isNotNull(), F.lit("ok"))
             .when(F.col("_clean_ok").isNotNull(), F.lit("case_or_blanks"))
             .when(F.col("_name_code").isNotNull(), F.lit("full_name"))
             .otherwise(F.lit("unknown")))
    canonical = (F.when(F.col("_exact").isNotNull(), s)
                 .when(F.col("_clean_ok").isNotNull(), F.col("_clean"))
                 .otherwise(F.col("_name_code")))
    return joined.select("practice_state", "rows", canonical.alias("canonical_state"),
                         issue.alias("issue"))


def deactivated_providers_report(providers_raw: DataFrame) -> DataFrame:
    """Deactivated provider ids per deactivation year (UTC).

    A deactivated id carries a deactivation date and usually nothing else, so
    staging drops it silently; this report shows how many there are and how
    many of them still have an active version (a row without a deactivation
    date) in the same release. Rows are first reduced per npi (a partial
    aggregation), then counted per year of the latest deactivation date.
    """
    per_npi = (providers_raw.filter(F.col("npi").isNotNull()).groupBy("npi")
               .agg(F.max("deactivation_date").alias("deactivated"),
                    F.count_if(F.col("deactivation_date").isNull()).alias("active_rows")))
    utc_year = F.year(F.to_utc_timestamp(F.col("deactivated"), F.current_timezone()))
    return (per_npi.filter(F.col("deactivated").isNotNull())
            .groupBy(utc_year.alias("deactivation_year"))
            .agg(F.count(F.lit(1)).alias("deactivated_ids"),
                 F.count_if(F.col("active_rows") > 0).alias("with_active_version")))


def primary_taxonomy_report(providers_raw: DataFrame) -> DataFrame:
    """Which of the three specialty slots carries the primary flag ('Y').

    The marts read slot 1 as the provider's specialty. For each slot holding
    the first 'Y' flag (1, 2 or 3; NULL when no slot is flagged) this reports
    the rows, the distinct provider ids, and the rows whose flagged code
    differs from the slot-1 code, i.e. where the marts show a specialty that is
    not the provider's primary one. Distinct ids are counted with a shuffle on
    (slot, id), so the dominant slot is spread over many tasks.
    """
    def flagged(i: int):
        return F.col(f"taxonomy_switch_{i}") == "Y"

    slot = (F.when(flagged(1), F.lit(1)).when(flagged(2), F.lit(2))
            .when(flagged(3), F.lit(3)).cast("int"))
    primary_code = (F.when(flagged(1), F.col("taxonomy_code_1"))
                    .when(flagged(2), F.col("taxonomy_code_2"))
                    .when(flagged(3), F.col("taxonomy_code_3")))
    differs = primary_code.isNotNull() & ~primary_code.eqNullSafe(F.col("taxonomy_code_1"))
    return providers_raw.groupBy(slot.alias("primary_slot")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("npi").alias("distinct_providers"),
        F.count_if(differs).alias("specialty_differs"))
