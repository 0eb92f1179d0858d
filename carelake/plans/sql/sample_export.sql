-- The first hundred provider rows in key order, as text read back from CSV.
SELECT CAST(npi AS VARCHAR) AS npi, NULLIF(entity_type_code, '') AS entity_type_code,
       NULLIF(practice_state, '') AS practice_state, NULLIF(practice_postal_code, '') AS practice_postal_code,
       NULLIF(taxonomy_code_1, '') AS taxonomy_code_1
FROM npi_records
ORDER BY npi ASC NULLS LAST, entity_type_code ASC NULLS LAST, practice_state ASC NULLS LAST,
         practice_postal_code ASC NULLS LAST, taxonomy_code_1 ASC NULLS LAST
LIMIT 100
