-- Per state, classification and display name.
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
specialty AS (
    SELECT p.state, t.classification AS specialty_classification, t.display_name AS specialty_name,
           CAST(count(*) AS BIGINT) AS provider_count,
           CAST(count(DISTINCT p.zip_code) AS BIGINT) AS zip_codes_covered
    FROM stg_providers p JOIN stg_taxonomy t ON p.taxonomy_code = t.taxonomy_code
    WHERE t.classification IS NOT NULL
    GROUP BY p.state, t.classification, t.display_name
)
SELECT * FROM specialty
