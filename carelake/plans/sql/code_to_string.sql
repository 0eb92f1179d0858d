-- Provider ids as text.
SELECT npi, CAST(npi AS VARCHAR) AS npi_text FROM npi_records
