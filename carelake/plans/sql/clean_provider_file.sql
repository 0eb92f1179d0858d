-- Cleaned provider rows.
SELECT * FROM (
    SELECT npi AS NPI, entity_type_code AS entity_type, provider_organization_name AS organization_name,
           provider_last_name AS last_name, provider_first_name AS first_name, practice_state AS state,
           substring(practice_postal_code, 1, 5) AS zip_code, taxonomy_code_1 AS taxonomy_code
    FROM npi_records
) cleaned
WHERE NPI IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL
