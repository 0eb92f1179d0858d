-- Providers with primary county and county names.
WITH stg_providers AS (
    SELECT CAST(npi AS VARCHAR) AS provider_id,
           CASE WHEN entity_type_code = '1' THEN 'Individual'
                WHEN entity_type_code = '2' THEN 'Organization'
                ELSE 'Unknown' END AS provider_type,
           CASE WHEN entity_type_code = '1' THEN provider_first_name || ' ' || provider_last_name
                ELSE provider_organization_name END AS provider_name,
           provider_first_name AS first_name,
           provider_last_name AS last_name,
           provider_organization_name AS organization_name,
           practice_state AS state,
           substring(practice_postal_code, 1, 5) AS zip_code,
           taxonomy_code_1 AS taxonomy_code,
           TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM npi_records
    WHERE npi IS NOT NULL AND practice_state IS NOT NULL AND practice_postal_code IS NOT NULL
),
stg_zip_county AS (
    SELECT zip_code, county_fips, TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM (
        SELECT zip_code, county_fips,
               row_number() OVER (PARTITION BY zip_code
                                  ORDER BY res_ratio DESC NULLS LAST, county_fips ASC) AS rn
        FROM (
            SELECT lpad(CAST(zip AS VARCHAR), 5, '0') AS zip_code,
                   lpad(CAST(county AS VARCHAR), 5, '0') AS county_fips,
                   CAST(res_ratio AS DOUBLE) AS res_ratio
            FROM zip_county_crosswalk
        ) padded
        WHERE zip_code IS NOT NULL AND county_fips IS NOT NULL
    ) ranked
    WHERE rn = 1
),
stg_census AS (
    SELECT fipscounty AS county_fips, countyname_fips AS county_name, state AS state_abbr,
           state_name, TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM county_reference
    WHERE fipscounty IS NOT NULL AND state IS NOT NULL
)
SELECT p.provider_id, p.zip_code, z.county_fips, c.county_name, c.state_name
FROM stg_providers p
LEFT JOIN stg_zip_county z ON p.zip_code = z.zip_code
LEFT JOIN stg_census c ON z.county_fips = c.county_fips
