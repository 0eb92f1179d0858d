-- The fifteen states listing the most counties.
WITH counts AS (
    SELECT state, CAST(count(fipscounty) AS BIGINT) AS county_count
    FROM county_reference GROUP BY state
)
SELECT state, county_count FROM counts ORDER BY county_count DESC, state ASC NULLS LAST LIMIT 15
