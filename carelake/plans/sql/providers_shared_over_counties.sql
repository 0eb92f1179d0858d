-- Providers per state and county, each ZIP's shared by residential ratio in whole numbers.
WITH per_zip AS (
    SELECT practice_state AS state, substring(practice_postal_code, 1, 5) AS zip_code, count(*) AS n
    FROM npi_records
    WHERE npi IS NOT NULL AND practice_state IS NOT NULL AND practice_postal_code IS NOT NULL
    GROUP BY ALL
),
ratios AS (
    SELECT substring(CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END, 1, 5) AS zip_code,
           substring(CASE WHEN length(c) < 5 THEN lpad(c, 5, '0') ELSE c END, 1, 5) AS county_fips,
           max(coalesce(res_ratio, 0)) AS ratio
    FROM (SELECT CAST(zip AS VARCHAR) AS z, CAST(county AS VARCHAR) AS c, res_ratio FROM zip_county_crosswalk)
    WHERE z IS NOT NULL AND c IS NOT NULL
    GROUP BY ALL
),
zips AS (SELECT zip_code, sum(ratio) AS total, count(*) AS counties FROM ratios GROUP BY zip_code),
shares AS (
    SELECT state, county_fips, sum(n * CASE WHEN total > 0 THEN ratio / total ELSE 1.0 / counties END) AS expected_providers
    FROM per_zip JOIN ratios USING (zip_code) JOIN zips USING (zip_code)
    GROUP BY ALL HAVING expected_providers > 0
),
placed AS (
    SELECT *, floor(round(expected_providers, 9)) AS whole,
           row_number() OVER (PARTITION BY state
                              ORDER BY round(round(expected_providers, 9) - floor(round(expected_providers, 9)), 9) DESC, county_fips) AS place
    FROM shares
),
missing AS (SELECT state, round(sum(expected_providers)) - sum(whole) AS n FROM placed GROUP BY state)
SELECT state, county_fips, expected_providers,
       CAST(whole + CASE WHEN place <= missing.n THEN 1 ELSE 0 END AS BIGINT) AS providers
FROM placed JOIN missing USING (state)
UNION ALL
SELECT state, NULL, CAST(sum(n) AS DOUBLE), CAST(sum(n) AS BIGINT)
FROM per_zip WHERE zip_code NOT IN (SELECT zip_code FROM zips) GROUP BY state
