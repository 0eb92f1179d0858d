-- Practice-state spellings with rows and the canonical code learned from the county list.
WITH codes AS (
    SELECT DISTINCT state AS code FROM county_reference WHERE state IS NOT NULL
),
names AS (
    SELECT upper(trim(state_name)) AS name, min(state) AS name_code
    FROM county_reference WHERE state IS NOT NULL AND state_name IS NOT NULL
    GROUP BY upper(trim(state_name))
),
spellings AS (
    SELECT practice_state, count(*) AS n, upper(trim(practice_state)) AS clean
    FROM npi_records GROUP BY practice_state
)
SELECT s.practice_state, CAST(s.n AS BIGINT) AS rows,
       CASE WHEN e.code IS NOT NULL THEN s.practice_state
            WHEN c.code IS NOT NULL THEN s.clean
            ELSE n.name_code END AS canonical_state,
       CASE WHEN s.practice_state IS NULL THEN 'missing'
            WHEN e.code IS NOT NULL THEN 'ok'
            WHEN c.code IS NOT NULL THEN 'case_or_blanks'
            WHEN n.name_code IS NOT NULL THEN 'full_name'
            ELSE 'unknown' END AS issue
FROM spellings s
LEFT JOIN codes e ON s.practice_state = e.code
LEFT JOIN codes c ON s.clean = c.code
LEFT JOIN names n ON s.clean = n.name
