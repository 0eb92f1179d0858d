-- One primary county per five-character ZIP.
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
)
SELECT * FROM stg_zip_county
