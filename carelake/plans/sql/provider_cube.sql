-- Distinct providers, ZIPs and specialty codes for every subset of state, type and grouping.
WITH stg_providers AS (
    SELECT CAST(npi AS VARCHAR) AS provider_id,
           CASE WHEN entity_type_code = '1' THEN 'Individual'
                WHEN entity_type_code = '2' THEN 'Organization'
                ELSE 'Unknown' END AS provider_type,
           practice_state AS state,
           substring(practice_postal_code, 1, 5) AS zip_code,
           taxonomy_code_1 AS taxonomy_code
    FROM npi_records
    WHERE npi IS NOT NULL AND practice_state IS NOT NULL AND practice_postal_code IS NOT NULL
),
grouped AS (
    SELECT p.*, t."grouping" AS specialty_group
    FROM stg_providers p LEFT JOIN (SELECT DISTINCT code, "grouping" FROM taxonomy_codes) t ON t.code = p.taxonomy_code
)
SELECT concat_ws(',', CASE WHEN grouping(state) = 0 THEN 'state' END,
                      CASE WHEN grouping(provider_type) = 0 THEN 'provider_type' END,
                      CASE WHEN grouping(specialty_group) = 0 THEN 'grouping' END) AS dimensions,
       state, provider_type, specialty_group AS "grouping",
       count(DISTINCT provider_id) AS providers, count(DISTINCT zip_code) AS zip_codes,
       count(DISTINCT taxonomy_code) AS specialties
FROM grouped
GROUP BY CUBE (state, provider_type, specialty_group)
