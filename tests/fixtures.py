"""Small hand-built registry tables with the awkward cases: NULL keys and
names, an unknown entity code and specialty code, unmapped and short ZIPs,
ratio ties, NULL ratios, unpadded county codes and a county in another state.
All names and codes are made up for the tests."""

from __future__ import annotations

PROVIDER_COLUMNS = ("npi", "entity_type_code", "provider_organization_name", "provider_last_name",
                    "provider_first_name", "practice_state", "practice_postal_code", "taxonomy_code_1")
PROVIDER_SCHEMA = ("npi bigint, entity_type_code string, provider_organization_name string, "
                   "provider_last_name string, provider_first_name string, practice_state string, "
                   "practice_postal_code string, taxonomy_code_1 string")
PROVIDERS = [
    (1000000001, "1", None, "Reed", "Ana", "MA", "021391234", "X1"),
    (1000000002, "2", "Bay Clinic", None, None, "MA", "02139", "X2"),
    (1000000003, "1", None, "Cho", None, "MA", "02140", "X1"),
    (1000000004, None, "Old Lab", None, None, "CA", "90001", "X9"),
    (1000000005, "1", None, "Diaz", "Lee", "CA", "99999", "X1"),
    (1000000006, "2", "West Care", None, None, "CA", "89501", "X3"),
    (1000000007, "1", None, "Fox", "Sam", "CA", "90002", None),
    (1000000008, "1", None, "Gray", "Kim", "MA", "2139", "X2"),
    (None, "1", None, "Hill", "Jo", "MA", "02139", "X1"),
    (1000000010, "1", None, "Ito", "Max", None, "02139", "X1"),
    (1000000011, "2", "No Address", None, None, "CA", None, "X2"),
]
TAXONOMY_SCHEMA = "code string, classification string, specialization string, display_name string"
TAXONOMY = [
    ("X1", "Family Medicine", None, "Family Physician"),
    ("X2", "Clinic", "Urgent Care", "Clinic, Urgent Care"),
    ("X3", None, None, "Unclassified"),
    (None, "Orphan", None, "Orphan"),
]
CROSSWALK_SCHEMA = "zip bigint, county bigint, res_ratio double"
CROSSWALK = [
    (2139, 25017, 0.9), (2139, 25025, 0.1),
    (2140, 25025, 0.5), (2140, 25017, 0.5),
    (90001, 6037, 0.6), (90001, 6059, None),
    (89501, 32031, 1.0),
    (90002, None, 0.8), (90002, 6999, 0.2),
    (None, 6037, 1.0),
]
COUNTY_SCHEMA = "fipscounty string, countyname_fips string, state string, state_name string, cbsa_code string"
COUNTIES = [
    ("25017", "MIDDLESEX", "MA", "MASSACHUSETTS", "14460"),
    ("25025", "SUFFOLK", "MA", "MASSACHUSETTS", "14460"),
    ("06037", "LOS ANGELES", "CA", "CALIFORNIA", "31080"),
    ("32031", "WASHOE", "NV", "NEVADA", None),
    ("6999", "UNPADDED", "CA", "CALIFORNIA", None),
    (None, "STATEWIDE", "CA", "CALIFORNIA", None),
    ("99001", "NO STATE", None, None, None),
]


def raw_tables(spark) -> dict:
    return {
        "npi_records": spark.createDataFrame(PROVIDERS, PROVIDER_SCHEMA),
        "taxonomy_codes": spark.createDataFrame(TAXONOMY, TAXONOMY_SCHEMA),
        "zip_county_crosswalk": spark.createDataFrame(CROSSWALK, CROSSWALK_SCHEMA),
        "county_reference": spark.createDataFrame(COUNTIES, COUNTY_SCHEMA),
    }
