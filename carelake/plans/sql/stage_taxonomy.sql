-- Staged specialty code list.
WITH stg_taxonomy AS (
    SELECT code AS taxonomy_code, classification, specialization, display_name,
           TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM taxonomy_codes
    WHERE code IS NOT NULL
)
SELECT * FROM stg_taxonomy
