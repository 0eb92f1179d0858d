-- ZIPs where the cleaning and staging rules disagree.
WITH stg_zip_county AS (
    SELECT zip_code, county_fips, TIMESTAMPTZ '2025-03-09 00:00:00+00' AS loaded_at
    FROM (
        SELECT zip_code, county_fips,
               row_number() OVER (PARTITION BY zip_code
                                  ORDER BY res_ratio DESC NULLS LAST, county_fips ASC) AS rn
        FROM (
            SELECT lpad(CAST(zip AS VARCHAR), 5, '0') AS zip_code,
                   lpad(CAST(county AS VARCHAR), 5, '0') AS county_fips,
                   CAST(res_ratio AS DOUBLE) AS res_ratio
            FROM zip_county_crosswalk
        ) padded
        WHERE zip_code IS NOT NULL AND county_fips IS NOT NULL
    ) ranked
    WHERE rn = 1
),
clean_zip_county AS (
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
SELECT coalesce(a.zip_code, b.zip_code) AS zip_code, a.county_fips AS clean_county_fips,
       b.county_fips AS staged_county_fips
FROM clean_zip_county a FULL OUTER JOIN stg_zip_county b ON a.zip_code = b.zip_code
WHERE coalesce(a.zip_code, b.zip_code) IS NOT NULL
  AND a.county_fips IS DISTINCT FROM b.county_fips
