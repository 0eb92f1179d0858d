-- Provider rows written.
SELECT CAST(count(*) AS BIGINT) AS rows_written FROM npi_records
