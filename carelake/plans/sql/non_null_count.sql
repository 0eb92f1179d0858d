-- Listed county codes with and without an area code.
SELECT cbsa_code IS NOT NULL AS has_cbsa, CAST(count(fipscounty) AS BIGINT) AS non_null
FROM county_reference GROUP BY cbsa_code IS NOT NULL
