-- Rows by the specialty slot that carries the first primary flag, and where it differs from slot 1.
WITH flagged AS (
    SELECT npi, taxonomy_code_1,
           CASE WHEN taxonomy_switch_1 = 'Y' THEN 1 WHEN taxonomy_switch_2 = 'Y' THEN 2
                WHEN taxonomy_switch_3 = 'Y' THEN 3 END AS primary_slot,
           CASE WHEN taxonomy_switch_1 = 'Y' THEN taxonomy_code_1
                WHEN taxonomy_switch_2 = 'Y' THEN taxonomy_code_2
                WHEN taxonomy_switch_3 = 'Y' THEN taxonomy_code_3 END AS primary_code
    FROM npi_records
)
SELECT CAST(primary_slot AS INTEGER) AS primary_slot,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT npi) AS BIGINT) AS distinct_providers,
       CAST(count(*) FILTER (WHERE primary_code IS NOT NULL
                             AND primary_code IS DISTINCT FROM taxonomy_code_1) AS BIGINT) AS specialty_differs
FROM flagged
GROUP BY primary_slot
