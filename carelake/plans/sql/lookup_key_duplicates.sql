-- Repeated keys in the specialty and county lookups.
WITH stg_taxonomy AS (
    SELECT code AS taxonomy_code, classification, specialization, display_name,
           TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM taxonomy_codes
    WHERE code IS NOT NULL
),
stg_census AS (
    SELECT fipscounty AS county_fips, countyname_fips AS county_name, state AS state_abbr,
           state_name, TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM county_reference
    WHERE fipscounty IS NOT NULL AND state IS NOT NULL
)
SELECT 'taxonomy' AS lookup, taxonomy_code AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT (taxonomy_code, classification, specialization, display_name, loaded_at)) AS BIGINT) AS distinct_rows
FROM stg_taxonomy GROUP BY taxonomy_code HAVING count(*) >= 2
UNION ALL
SELECT 'census', county_fips, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (county_fips, county_name, state_abbr, state_name, loaded_at)) AS BIGINT)
FROM stg_census GROUP BY county_fips HAVING count(*) >= 2
