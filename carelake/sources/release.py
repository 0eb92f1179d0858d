"""Load a registry release from the files it is delivered in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.csv import csv_scan
from carelake.sources.split_csv import split_csv_scan
from carelake.sources.tables import COUNTIES, CROSSWALK, PROVIDERS, TAXONOMY, table_location
from carelake.sources.workbooks import ingest_workbooks

# Column names of the raw tables by the header they have in release files. Columns
# may also stand under their own names.
RELEASE_HEADERS = {
    PROVIDERS: {
        "NPI": "npi",
        "Entity Type Code": "entity_type_code",
        "Provider Organization Name (Legal Business Name)": "provider_organization_name",
        "Provider Last Name (Legal Name)": "provider_last_name",
        "Provider First Name": "provider_first_name",
        "Provider Business Practice Location Address State Name": "practice_state",
        "Provider Business Practice Location Address Postal Code": "practice_postal_code",
        "Healthcare Provider Taxonomy Code_1": "taxonomy_code_1",
    },
    TAXONOMY: {"Code": "code", "Classification": "classification", "Specialization": "specialization",
               "Display Name": "display_name"},
    COUNTIES: {"fipscounty": "fipscounty", "countyname_fips": "countyname_fips", "state": "state",
               "state_name": "state_name", "cbsa_code": "cbsa_code", "cbsa_name": "cbsa_name"},
}
CROSSWALK_HEADERS = {"ZIP": ("zip", "bigint"), "COUNTY": ("county", "bigint"), "RES_RATIO": ("res_ratio", "double")}
# All columns of a provider record that the registry keeps.
PROVIDER_TYPES = {
    "npi": "bigint",
    **dict.fromkeys(("entity_type_code", "provider_organization_name", "provider_last_name", "provider_first_name",
                     "provider_middle_name", "provider_credential", "provider_gender_code", "is_sole_proprietor",
                     "practice_address_line_1", "practice_city", "practice_state", "practice_postal_code",
                     "practice_country_code", "practice_phone", "taxonomy_code_1", "taxonomy_switch_1", "taxonomy_code_2",
                     "taxonomy_switch_2", "taxonomy_code_3", "taxonomy_switch_3"), "string"),
    **dict.fromkeys(("enumeration_date", "last_update_date", "deactivation_date"), "timestamp"),
}
# Written forms of values that are not text; others are invalid.
FORMS = {"bigint": r"^[+-]?[0-9]+$", "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"}


def load_providers(spark: SparkSession, path: str, location: str) -> tuple[DataFrame, DataFrame]:
    """Load a provider release, a CSV file or a folder of them, into the registry
    table at ``location``, which it replaces.

    Returns the typed table and the quarantined rows as text. Columns are found by
    header in each file; missing ones are NULL and unknown ones are left out. Empty
    fields are NULL, and all other text stays as it is. Rows whose id or dates are
    neither empty nor valid are quarantined. Files are read by many tasks each.
    """
    file = split_csv_scan(spark, path)
    names = {column: header for header, column in RELEASE_HEADERS[PROVIDERS].items()}
    held = lambda c: next((F.col(f"`{n}`") for n in (names.get(c), c) if n in file.columns), F.lit(None).cast("string"))
    text = file.select(F.struct(*[F.nullif(held(c), F.lit("")).alias(c) for c in PROVIDER_TYPES]).alias("text"))
    typed, invalid = [], F.lit(False)
    for column, kind in PROVIDER_TYPES.items():
        value = F.col(f"text.{column}")
        if kind != "string":
            cast = F.when(value.rlike(FORMS[kind]), value.try_cast(kind))
            invalid |= value.isNotNull() & cast.isNull()
            value = cast
        typed.append(value.alias(column))
    rows = text.select(*typed, F.when(invalid, F.col("text")).alias("text"), invalid.alias("quarantined"))
    rows.write.mode("overwrite").partitionBy("quarantined").parquet(location)
    stored = spark.read.schema(rows.schema).parquet(location)
    return stored.where("NOT quarantined").select(*PROVIDER_TYPES), stored.where("quarantined").select("text.*")


def load_release(spark: SparkSession, providers: str, taxonomy: str, counties: str, workbooks: str,
                 location: str) -> dict[str, DataFrame]:
    """Write the raw tables under ``location`` from three CSV files or folders and
    a folder of crosswalk workbooks, and return them read back.

    Columns are found by header, in any order, and others are left out. An empty
    CSV field is NULL; all other text stays as it is, line breaks included.
    """
    loaded = {PROVIDERS: load_providers(spark, providers, table_location(location, PROVIDERS))[0]}
    frames = {CROSSWALK: ingest_workbooks(spark, workbooks, CROSSWALK_HEADERS)}
    for name, path in ((TAXONOMY, taxonomy), (COUNTIES, counties)):
        file = csv_scan(spark, path, multi_line=True)
        frames[name] = file.select(*[F.col(f"`{header}`").alias(column) for header, column in RELEASE_HEADERS[name].items()])
    for name, frame in frames.items():
        frame.write.mode("overwrite").parquet(table_location(location, name))
        loaded[name] = spark.read.parquet(table_location(location, name))
    return loaded
