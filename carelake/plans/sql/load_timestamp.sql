-- Specialty codes with the load stamp.
SELECT code, TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at FROM taxonomy_codes
