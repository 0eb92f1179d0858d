-- Position, name, type and NULL count per provider column.
SELECT CAST(1 AS INTEGER) AS position, 'npi' AS column_name, 'bigint' AS data_type,
       CAST(count(*) FILTER (WHERE npi IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'entity_type_code' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE entity_type_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'provider_organization_name' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE provider_organization_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'provider_last_name' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE provider_last_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'provider_first_name' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE provider_first_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'provider_middle_name' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE provider_middle_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'provider_credential' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE provider_credential IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'provider_gender_code' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE provider_gender_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'is_sole_proprietor' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE is_sole_proprietor IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'practice_address_line_1' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE practice_address_line_1 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'practice_city' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE practice_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'practice_state' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE practice_state IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'practice_postal_code' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE practice_postal_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'practice_country_code' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE practice_country_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'practice_phone' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE practice_phone IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'taxonomy_code_1' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE taxonomy_code_1 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'taxonomy_switch_1' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE taxonomy_switch_1 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'taxonomy_code_2' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE taxonomy_code_2 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'taxonomy_switch_2' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE taxonomy_switch_2 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'taxonomy_code_3' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE taxonomy_code_3 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'taxonomy_switch_3' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE taxonomy_switch_3 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'enumeration_date' AS column_name, 'timestamp' AS data_type,
       CAST(count(*) FILTER (WHERE enumeration_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'last_update_date' AS column_name, 'timestamp' AS data_type,
       CAST(count(*) FILTER (WHERE last_update_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
UNION ALL
SELECT CAST(24 AS INTEGER) AS position, 'deactivation_date' AS column_name, 'timestamp' AS data_type,
       CAST(count(*) FILTER (WHERE deactivation_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM npi_records
