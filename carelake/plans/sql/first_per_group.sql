-- Per raw ZIP, the row chosen by the cleaning rule.
SELECT zip, county, res_ratio FROM (
    SELECT zip, county, res_ratio,
           row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS FIRST, county ASC NULLS LAST) AS rn
    FROM zip_county_crosswalk
) ranked WHERE rn = 1
