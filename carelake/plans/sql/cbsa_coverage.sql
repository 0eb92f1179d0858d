-- Counties with and without an area code.
SELECT true AS has_cbsa,
       CAST(count(*) FILTER (WHERE fipscounty IS NOT NULL AND cbsa_code IS NOT NULL) AS BIGINT) AS county_count
FROM county_reference
UNION ALL
SELECT false, CAST(count(*) FILTER (WHERE fipscounty IS NOT NULL AND cbsa_code IS NULL) AS BIGINT)
FROM county_reference
