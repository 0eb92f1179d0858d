-- Staged county list, state first.
SELECT state AS state_code, state_name, fipscounty AS county_fips,
       countyname_fips AS county_name, TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
FROM county_reference
WHERE fipscounty IS NOT NULL AND state IS NOT NULL
