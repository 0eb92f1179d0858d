-- Rows and columns before and after cleaning.
WITH clean_zip_county AS (
    SELECT zip_code, county_fips
    FROM (
        SELECT zip_code, county_fips,
               row_number() OVER (PARTITION BY zip_code
                                  ORDER BY res_ratio DESC NULLS FIRST, county_fips ASC NULLS LAST) AS rn
        FROM (
            SELECT CASE WHEN length(CAST(zip AS VARCHAR)) >= 5 THEN CAST(zip AS VARCHAR) ELSE lpad(CAST(zip AS VARCHAR), 5, '0') END AS zip_code, CASE WHEN length(CAST(county AS VARCHAR)) >= 5 THEN CAST(county AS VARCHAR) ELSE lpad(CAST(county AS VARCHAR), 5, '0') END AS county_fips,
                   CAST(res_ratio AS DOUBLE) AS res_ratio
            FROM zip_county_crosswalk
        ) filled
    ) ranked
    WHERE rn = 1
)
SELECT 'providers' AS dataset, 'before' AS stage, CAST((SELECT count(*) FROM npi_records) AS BIGINT) AS row_count,
       CAST(24 AS INTEGER) AS column_count
UNION ALL SELECT 'providers', 'after',
       CAST((SELECT count(*) FROM npi_records WHERE npi IS NOT NULL AND practice_state IS NOT NULL
             AND practice_postal_code IS NOT NULL) AS BIGINT), CAST(8 AS INTEGER)
UNION ALL SELECT 'zip_county', 'before', CAST((SELECT count(*) FROM zip_county_crosswalk) AS BIGINT), CAST(8 AS INTEGER)
UNION ALL SELECT 'zip_county', 'after', CAST((SELECT count(*) FROM clean_zip_county) AS BIGINT), CAST(2 AS INTEGER)
