-- Staged county list.
WITH stg_census AS (
    SELECT fipscounty AS county_fips, countyname_fips AS county_name, state AS state_abbr,
           state_name, TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM county_reference
    WHERE fipscounty IS NOT NULL AND state IS NOT NULL
)
SELECT * FROM stg_census
