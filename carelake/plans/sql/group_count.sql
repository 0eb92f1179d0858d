-- Raw rows per state text and entity code.
SELECT practice_state, entity_type_code, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records GROUP BY practice_state, entity_type_code
