-- Deactivated provider ids per UTC deactivation year, and how many still have an active version.
WITH per_npi AS (
    SELECT npi, max(deactivation_date) AS deactivated,
           count(*) FILTER (WHERE deactivation_date IS NULL) AS active_rows
    FROM npi_records
    WHERE npi IS NOT NULL
    GROUP BY npi
)
SELECT CAST(year(timezone('UTC', deactivated)) AS INTEGER) AS deactivation_year,
       CAST(count(*) AS BIGINT) AS deactivated_ids,
       CAST(count(*) FILTER (WHERE active_rows > 0) AS BIGINT) AS with_active_version
FROM per_npi
WHERE deactivated IS NOT NULL
GROUP BY 1
