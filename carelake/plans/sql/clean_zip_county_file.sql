-- One county per ZIP by the cleaning rule.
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
SELECT * FROM clean_zip_county
