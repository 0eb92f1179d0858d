"""Cleaning jobs for raw release files, the alternative to staging that
produces stand-alone Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import zero_fill, zip5
from carelake.operators.aggregates import first_per_group
from carelake.operators.relational import drop_incomplete, select_rename

# Raw provider columns kept by the cleaner, in output order, with their new names.
PROVIDER_CLEAN_MAPPING = (
    ("npi", "NPI"),
    ("entity_type_code", "entity_type"),
    ("provider_organization_name", "organization_name"),
    ("provider_last_name", "last_name"),
    ("provider_first_name", "first_name"),
    ("practice_state", "state"),
    ("practice_postal_code", "zip_code"),
    ("taxonomy_code_1", "taxonomy_code"),
)


def clean_providers(raw: DataFrame) -> DataFrame:
    """Keep eight columns under new names, cut the postal code to five
    characters, and drop rows without NPI, state or ZIP. The entity code stays
    undecoded and no text is trimmed or recased."""
    renamed = select_rename(raw, PROVIDER_CLEAN_MAPPING)
    cut = renamed.withColumn("zip_code", zip5("zip_code"))
    return drop_incomplete(cut, ["NPI", "state", "zip_code"])


def clean_zip_county(raw: DataFrame) -> DataFrame:
    """One county per ZIP by the cleaning rule.

    Codes are zero-filled but never cut (a nine-digit ZIP stays nine digits),
    no row is dropped for NULLs (a NULL ZIP is one group), and the winner has
    the highest residential ratio with a NULL ratio ranking above every number;
    ties go to the lowest county code, NULL last.
    """
    filled = raw.select(zero_fill("zip").alias("zip_code"), zero_fill("county").alias("county_fips"),
                        F.col("res_ratio").cast("double").alias("res_ratio"))
    return first_per_group(filled, ["zip_code"], weight="res_ratio", tiebreak="county_fips",
                           columns=["county_fips"])


def _observed_write(df: DataFrame, location: str, name: str):
    """Write ``df`` as Parquet (replacing ``location``) and return the row
    count observed during that same write."""
    from pyspark.sql import Observation

    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(location)
    return int(obs.get["rows"])


def clean_provider_file(raw: DataFrame, location: str) -> dict[str, int]:
    """Clean a provider release and store it as Parquet at ``location``.

    Rows before and after cleaning are observed in the one pass that writes
    the output; returns rows and columns before and after.
    """
    from pyspark.sql import Observation

    before = Observation("providers_before")
    counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_providers(counted)
    after_rows = _observed_write(cleaned, location, "providers_after")
    return {"rows_before": int(before.get["rows"]), "columns_before": len(raw.columns),
            "rows_after": after_rows, "columns_after": len(cleaned.columns)}


def clean_zip_county_file(raw: DataFrame, location: str) -> dict[str, int]:
    """Reduce the crosswalk to one county per ZIP and store it as Parquet."""
    from pyspark.sql import Observation

    before = Observation("zip_county_before")
    counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_zip_county(counted)
    after_rows = _observed_write(cleaned, location, "zip_county_after")
    return {"rows_before": int(before.get["rows"]), "columns_before": len(raw.columns),
            "rows_after": after_rows, "columns_after": len(cleaned.columns)}


def cleaning_audit(spark, providers_raw: DataFrame, zip_county_raw: DataFrame,
                   location: str) -> DataFrame:
    """Run both cleaning jobs into ``location`` and report rows and columns of
    each input before and after cleaning (four rows)."""
    root = location.rstrip("/")
    results = {"providers": clean_provider_file(providers_raw, f"{root}/providers"),
               "zip_county": clean_zip_county_file(zip_county_raw, f"{root}/zip_county")}
    rows = []
    for dataset, r in results.items():
        rows.append((dataset, "before", r["rows_before"], r["columns_before"]))
        rows.append((dataset, "after", r["rows_after"], r["columns_after"]))
    return spark.createDataFrame(rows, "dataset string, stage string, row_count bigint, column_count int")


def latest_provider_records(raw: DataFrame, cutoff=None) -> DataFrame:
    """The current registry snapshot: one row per npi, its latest version.

    Release files repeat an npi when a record changed (a later
    ``last_update_date``) and sometimes carry exact copies. Rows without an
    npi are dropped; with ``cutoff`` (a UTC timestamp), rows updated at or
    after it belong to the next release and are left out, while rows without
    an update date stay. The winner has the latest update date (NULL last);
    the remaining columns break ties, so the choice never depends on file
    order. ``versions`` counts the npi's rows that were considered.

    The choice is a ``max`` over an ordering struct: a partial aggregation
    keyed by npi, so no npi's rows are sorted together in one task.
    """
    from carelake.functions import load_timestamp

    rows = raw.filter(F.col("npi").isNotNull())
    if cutoff is not None:
        updated = F.col("last_update_date")
        rows = rows.filter(updated.isNull() | (updated < load_timestamp(cutoff)))
    others = [c for c in raw.columns if c not in ("npi", "last_update_date")]
    order = F.struct(F.col("last_update_date").alias("last_update_date"),
                     *[F.col(c).alias(c) for c in others])
    best = rows.groupBy("npi").agg(F.max(order).alias("_best"),
                                   F.count(F.lit(1)).alias("versions"))
    return best.select("npi", *[F.col(f"_best.{c}").alias(c) for c in raw.columns if c != "npi"],
                       "versions").select(*raw.columns, "versions")
