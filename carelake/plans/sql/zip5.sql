-- Postal codes cut to five characters.
SELECT practice_postal_code, substring(practice_postal_code, 1, 5) AS zip_code FROM npi_records
