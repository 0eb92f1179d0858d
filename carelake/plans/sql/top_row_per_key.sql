-- Per raw ZIP, the row ranked first by the staging rule.
SELECT zip, county, res_ratio FROM (
    SELECT zip, county, res_ratio,
           row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS LAST, county ASC) AS rn
    FROM zip_county_crosswalk WHERE zip IS NOT NULL AND county IS NOT NULL
) ranked WHERE rn = 1
