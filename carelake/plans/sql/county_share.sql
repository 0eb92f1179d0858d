-- Shares of listed counties among the top ten states.
WITH counts AS (
    SELECT state, CAST(count(fipscounty) AS BIGINT) AS county_count
    FROM county_reference GROUP BY state
)
SELECT state, county_count,
       round(CAST(100 AS DOUBLE) * county_count / NULLIF(sum(county_count) OVER (), 0) * 10) / 10 AS pct
FROM (SELECT * FROM counts ORDER BY county_count DESC, state ASC NULLS LAST LIMIT 10) top
