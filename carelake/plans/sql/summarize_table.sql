-- Exact column summary of the by-state mart.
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
)
SELECT 'state' AS column_name, 'string' AS column_type, CAST(min(state) AS VARCHAR) AS min, CAST(max(state) AS VARCHAR) AS max,
       CAST(count(DISTINCT state) AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS avg, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       CAST(count(*) AS BIGINT) AS count,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE state IS NULL) / NULLIF(count(*), 0) * 100) / 100 AS null_percentage
FROM by_state
UNION ALL
SELECT 'total_providers' AS column_name, 'bigint' AS column_type, CAST(min(total_providers) AS VARCHAR) AS min, CAST(max(total_providers) AS VARCHAR) AS max,
       CAST(count(DISTINCT total_providers) AS BIGINT) AS distinct_count, avg(CAST(total_providers AS DOUBLE)) AS avg, stddev_samp(CAST(total_providers AS DOUBLE)) AS std, quantile_cont(CAST(total_providers AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(total_providers AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(total_providers AS DOUBLE), 0.75) AS q75,
       CAST(count(*) AS BIGINT) AS count,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE total_providers IS NULL) / NULLIF(count(*), 0) * 100) / 100 AS null_percentage
FROM by_state
UNION ALL
SELECT 'individual_providers' AS column_name, 'bigint' AS column_type, CAST(min(individual_providers) AS VARCHAR) AS min, CAST(max(individual_providers) AS VARCHAR) AS max,
       CAST(count(DISTINCT individual_providers) AS BIGINT) AS distinct_count, avg(CAST(individual_providers AS DOUBLE)) AS avg, stddev_samp(CAST(individual_providers AS DOUBLE)) AS std, quantile_cont(CAST(individual_providers AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(individual_providers AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(individual_providers AS DOUBLE), 0.75) AS q75,
       CAST(count(*) AS BIGINT) AS count,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE individual_providers IS NULL) / NULLIF(count(*), 0) * 100) / 100 AS null_percentage
FROM by_state
UNION ALL
SELECT 'organization_providers' AS column_name, 'bigint' AS column_type, CAST(min(organization_providers) AS VARCHAR) AS min, CAST(max(organization_providers) AS VARCHAR) AS max,
       CAST(count(DISTINCT organization_providers) AS BIGINT) AS distinct_count, avg(CAST(organization_providers AS DOUBLE)) AS avg, stddev_samp(CAST(organization_providers AS DOUBLE)) AS std, quantile_cont(CAST(organization_providers AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(organization_providers AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(organization_providers AS DOUBLE), 0.75) AS q75,
       CAST(count(*) AS BIGINT) AS count,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE organization_providers IS NULL) / NULLIF(count(*), 0) * 100) / 100 AS null_percentage
FROM by_state
UNION ALL
SELECT 'unique_zip_codes' AS column_name, 'bigint' AS column_type, CAST(min(unique_zip_codes) AS VARCHAR) AS min, CAST(max(unique_zip_codes) AS VARCHAR) AS max,
       CAST(count(DISTINCT unique_zip_codes) AS BIGINT) AS distinct_count, avg(CAST(unique_zip_codes AS DOUBLE)) AS avg, stddev_samp(CAST(unique_zip_codes AS DOUBLE)) AS std, quantile_cont(CAST(unique_zip_codes AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(unique_zip_codes AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(unique_zip_codes AS DOUBLE), 0.75) AS q75,
       CAST(count(*) AS BIGINT) AS count,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE unique_zip_codes IS NULL) / NULLIF(count(*), 0) * 100) / 100 AS null_percentage
FROM by_state
UNION ALL
SELECT 'unique_specialties' AS column_name, 'bigint' AS column_type, CAST(min(unique_specialties) AS VARCHAR) AS min, CAST(max(unique_specialties) AS VARCHAR) AS max,
       CAST(count(DISTINCT unique_specialties) AS BIGINT) AS distinct_count, avg(CAST(unique_specialties AS DOUBLE)) AS avg, stddev_samp(CAST(unique_specialties AS DOUBLE)) AS std, quantile_cont(CAST(unique_specialties AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(unique_specialties AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(unique_specialties AS DOUBLE), 0.75) AS q75,
       CAST(count(*) AS BIGINT) AS count,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE unique_specialties IS NULL) / NULLIF(count(*), 0) * 100) / 100 AS null_percentage
FROM by_state
UNION ALL
SELECT 'pct_individual' AS column_name, 'double' AS column_type, CAST(min(pct_individual) AS VARCHAR) AS min, CAST(max(pct_individual) AS VARCHAR) AS max,
       CAST(count(DISTINCT pct_individual) AS BIGINT) AS distinct_count, avg(CAST(pct_individual AS DOUBLE)) AS avg, stddev_samp(CAST(pct_individual AS DOUBLE)) AS std, quantile_cont(CAST(pct_individual AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(pct_individual AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(pct_individual AS DOUBLE), 0.75) AS q75,
       CAST(count(*) AS BIGINT) AS count,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE pct_individual IS NULL) / NULLIF(count(*), 0) * 100) / 100 AS null_percentage
FROM by_state
