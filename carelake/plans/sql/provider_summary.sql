-- One-row registry summary.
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
)
SELECT * FROM summary
