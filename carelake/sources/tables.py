"""The four raw registry inputs, stored as Parquet datasets in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of a registry release: provider rows, the specialty (taxonomy)
# code list, the ZIP-to-county crosswalk and the county list.
PROVIDERS = "npi_records"
TAXONOMY = "taxonomy_codes"
CROSSWALK = "zip_county_crosswalk"
COUNTIES = "county_reference"
RAW_TABLES = (PROVIDERS, TAXONOMY, CROSSWALK, COUNTIES)


def table_location(input_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``input_dir``."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_location(input_dir, name))


def read_raw_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the four raw inputs, keyed by table name."""
    return {name: read_raw_table(spark, input_dir, name) for name in RAW_TABLES}
