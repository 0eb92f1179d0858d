-- Cross-checks between marts and staging.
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
stg_taxonomy AS (
    SELECT code AS taxonomy_code, classification, specialization, display_name,
           TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM taxonomy_codes
    WHERE code IS NOT NULL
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
),
summary AS (
    SELECT total_providers, total_individuals, total_organizations, total_states,
           total_zip_codes, total_specialties,
           round(CAST(100 AS DOUBLE) * total_individuals / NULLIF(total_providers, 0) * 100) / 100 AS pct_individuals,
           round(CAST(100 AS DOUBLE) * total_organizations / NULLIF(total_providers, 0) * 100) / 100 AS pct_organizations,
           TIMESTAMPTZ '2025-03-09 00:00:00+00' AS summary_date
    FROM (
        SELECT CAST(count(*) AS BIGINT) AS total_providers,
               CAST(count(*) FILTER (WHERE provider_type = 'Individual') AS BIGINT) AS total_individuals,
               CAST(count(*) FILTER (WHERE provider_type = 'Organization') AS BIGINT) AS total_organizations,
               CAST(count(DISTINCT state) AS BIGINT) AS total_states,
               CAST(count(DISTINCT zip_code) AS BIGINT) AS total_zip_codes,
               CAST(count(DISTINCT taxonomy_code) AS BIGINT) AS total_specialties
        FROM stg_providers
    ) agg
),
by_state AS (
    SELECT state, total_providers, individual_providers, organization_providers,
           unique_zip_codes, unique_specialties,
           round(CAST(100 AS DOUBLE) * individual_providers / NULLIF(total_providers, 0) * 100) / 100 AS pct_individual
    FROM (
        SELECT state,
               CAST(count(*) AS BIGINT) AS total_providers,
               CAST(count(*) FILTER (WHERE provider_type = 'Individual') AS BIGINT) AS individual_providers,
               CAST(count(*) FILTER (WHERE provider_type = 'Organization') AS BIGINT) AS organization_providers,
               CAST(count(DISTINCT zip_code) AS BIGINT) AS unique_zip_codes,
               CAST(count(DISTINCT taxonomy_code) AS BIGINT) AS unique_specialties
        FROM stg_providers GROUP BY state
    ) agg
),
by_county AS (
    SELECT p.state, z.county_fips,
           CAST(count(*) AS BIGINT) AS total_providers,
           CAST(count(*) FILTER (WHERE p.provider_type = 'Individual') AS BIGINT) AS individual_providers,
           CAST(count(*) FILTER (WHERE p.provider_type = 'Organization') AS BIGINT) AS organization_providers,
           CAST(count(DISTINCT p.zip_code) AS BIGINT) AS unique_zip_codes
    FROM stg_providers p JOIN stg_zip_county z ON p.zip_code = z.zip_code
    GROUP BY p.state, z.county_fips
),
by_geography AS (
    SELECT p.state, c.state_name, z.county_fips, c.county_name,
           CAST(count(*) AS BIGINT) AS total_providers,
           CAST(count(*) FILTER (WHERE p.provider_type = 'Individual') AS BIGINT) AS individual_providers,
           CAST(count(*) FILTER (WHERE p.provider_type = 'Organization') AS BIGINT) AS organization_providers
    FROM stg_providers p
    JOIN stg_zip_county z ON p.zip_code = z.zip_code
    LEFT JOIN stg_census c ON z.county_fips = c.county_fips
    GROUP BY p.state, c.state_name, z.county_fips, c.county_name
),
specialty AS (
    SELECT p.state, t.classification AS specialty_classification, t.display_name AS specialty_name,
           CAST(count(*) AS BIGINT) AS provider_count,
           CAST(count(DISTINCT p.zip_code) AS BIGINT) AS zip_codes_covered
    FROM stg_providers p JOIN stg_taxonomy t ON p.taxonomy_code = t.taxonomy_code
    WHERE t.classification IS NOT NULL
    GROUP BY p.state, t.classification, t.display_name
),
directory AS (
    SELECT p.provider_id, p.provider_type, p.provider_name, p.state, p.zip_code,
           t.classification AS specialty_classification, t.display_name AS specialty_name,
           z.county_fips, c.county_name, c.state_name
    FROM stg_providers p
    LEFT JOIN stg_taxonomy t ON p.taxonomy_code = t.taxonomy_code
    LEFT JOIN stg_zip_county z ON p.zip_code = z.zip_code
    LEFT JOIN stg_census c ON z.county_fips = c.county_fips
)
SELECT invariant, left_value, right_value, left_value IS NOT DISTINCT FROM right_value AS holds
FROM (
    SELECT 'state_totals_match_summary' AS invariant,
           CAST((SELECT sum(total_providers) FROM by_state) AS BIGINT) AS left_value,
           CAST((SELECT total_providers FROM summary) AS BIGINT) AS right_value
    UNION ALL SELECT 'directory_matches_staging',
           CAST((SELECT count(*) FROM directory) AS BIGINT), CAST((SELECT count(*) FROM stg_providers) AS BIGINT)
    UNION ALL SELECT 'county_matches_geography',
           CAST((SELECT sum(total_providers) FROM by_county) AS BIGINT),
           CAST((SELECT sum(total_providers) FROM by_geography) AS BIGINT)
    UNION ALL SELECT 'zip_county_unique',
           CAST((SELECT count(*) FROM stg_zip_county) AS BIGINT),
           CAST((SELECT count(DISTINCT zip_code) FROM stg_zip_county) AS BIGINT)
) sides
