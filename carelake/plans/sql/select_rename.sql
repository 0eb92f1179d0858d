-- Eight provider columns under cleaned names.
SELECT npi AS NPI, entity_type_code AS entity_type, provider_organization_name AS organization_name,
       provider_last_name AS last_name, provider_first_name AS first_name, practice_state AS state,
       practice_postal_code AS zip_code_raw, taxonomy_code_1 AS taxonomy_code
FROM npi_records
