-- Exact statistics of the crosswalk's numeric columns.
SELECT 'zip' AS column_name, CAST(count(zip) AS BIGINT) AS count,
       CAST(count(*) - count(zip) AS BIGINT) AS null_count, avg(CAST(zip AS DOUBLE)) AS mean, stddev_samp(CAST(zip AS DOUBLE)) AS std,
       min(CAST(zip AS DOUBLE)) AS min, list_sort(list(CAST(zip AS DOUBLE)) FILTER (WHERE zip IS NOT NULL))[CAST(floor((count(zip) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, list_sort(list(CAST(zip AS DOUBLE)) FILTER (WHERE zip IS NOT NULL))[CAST(floor((count(zip) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS q50, list_sort(list(CAST(zip AS DOUBLE)) FILTER (WHERE zip IS NOT NULL))[CAST(floor((count(zip) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, max(CAST(zip AS DOUBLE)) AS max
FROM zip_county_crosswalk
UNION ALL
SELECT 'county' AS column_name, CAST(count(county) AS BIGINT) AS count,
       CAST(count(*) - count(county) AS BIGINT) AS null_count, avg(CAST(county AS DOUBLE)) AS mean, stddev_samp(CAST(county AS DOUBLE)) AS std,
       min(CAST(county AS DOUBLE)) AS min, list_sort(list(CAST(county AS DOUBLE)) FILTER (WHERE county IS NOT NULL))[CAST(floor((count(county) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, list_sort(list(CAST(county AS DOUBLE)) FILTER (WHERE county IS NOT NULL))[CAST(floor((count(county) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS q50, list_sort(list(CAST(county AS DOUBLE)) FILTER (WHERE county IS NOT NULL))[CAST(floor((count(county) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, max(CAST(county AS DOUBLE)) AS max
FROM zip_county_crosswalk
UNION ALL
SELECT 'res_ratio' AS column_name, CAST(count(res_ratio) AS BIGINT) AS count,
       CAST(count(*) - count(res_ratio) AS BIGINT) AS null_count, avg(CAST(res_ratio AS DOUBLE)) AS mean, stddev_samp(CAST(res_ratio AS DOUBLE)) AS std,
       min(CAST(res_ratio AS DOUBLE)) AS min, list_sort(list(CAST(res_ratio AS DOUBLE)) FILTER (WHERE res_ratio IS NOT NULL))[CAST(floor((count(res_ratio) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, list_sort(list(CAST(res_ratio AS DOUBLE)) FILTER (WHERE res_ratio IS NOT NULL))[CAST(floor((count(res_ratio) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS q50, list_sort(list(CAST(res_ratio AS DOUBLE)) FILTER (WHERE res_ratio IS NOT NULL))[CAST(floor((count(res_ratio) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, max(CAST(res_ratio AS DOUBLE)) AS max
FROM zip_county_crosswalk
UNION ALL
SELECT 'bus_ratio' AS column_name, CAST(count(bus_ratio) AS BIGINT) AS count,
       CAST(count(*) - count(bus_ratio) AS BIGINT) AS null_count, avg(CAST(bus_ratio AS DOUBLE)) AS mean, stddev_samp(CAST(bus_ratio AS DOUBLE)) AS std,
       min(CAST(bus_ratio AS DOUBLE)) AS min, list_sort(list(CAST(bus_ratio AS DOUBLE)) FILTER (WHERE bus_ratio IS NOT NULL))[CAST(floor((count(bus_ratio) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, list_sort(list(CAST(bus_ratio AS DOUBLE)) FILTER (WHERE bus_ratio IS NOT NULL))[CAST(floor((count(bus_ratio) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS q50, list_sort(list(CAST(bus_ratio AS DOUBLE)) FILTER (WHERE bus_ratio IS NOT NULL))[CAST(floor((count(bus_ratio) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, max(CAST(bus_ratio AS DOUBLE)) AS max
FROM zip_county_crosswalk
UNION ALL
SELECT 'oth_ratio' AS column_name, CAST(count(oth_ratio) AS BIGINT) AS count,
       CAST(count(*) - count(oth_ratio) AS BIGINT) AS null_count, avg(CAST(oth_ratio AS DOUBLE)) AS mean, stddev_samp(CAST(oth_ratio AS DOUBLE)) AS std,
       min(CAST(oth_ratio AS DOUBLE)) AS min, list_sort(list(CAST(oth_ratio AS DOUBLE)) FILTER (WHERE oth_ratio IS NOT NULL))[CAST(floor((count(oth_ratio) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, list_sort(list(CAST(oth_ratio AS DOUBLE)) FILTER (WHERE oth_ratio IS NOT NULL))[CAST(floor((count(oth_ratio) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS q50, list_sort(list(CAST(oth_ratio AS DOUBLE)) FILTER (WHERE oth_ratio IS NOT NULL))[CAST(floor((count(oth_ratio) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, max(CAST(oth_ratio AS DOUBLE)) AS max
FROM zip_county_crosswalk
UNION ALL
SELECT 'tot_ratio' AS column_name, CAST(count(tot_ratio) AS BIGINT) AS count,
       CAST(count(*) - count(tot_ratio) AS BIGINT) AS null_count, avg(CAST(tot_ratio AS DOUBLE)) AS mean, stddev_samp(CAST(tot_ratio AS DOUBLE)) AS std,
       min(CAST(tot_ratio AS DOUBLE)) AS min, list_sort(list(CAST(tot_ratio AS DOUBLE)) FILTER (WHERE tot_ratio IS NOT NULL))[CAST(floor((count(tot_ratio) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, list_sort(list(CAST(tot_ratio AS DOUBLE)) FILTER (WHERE tot_ratio IS NOT NULL))[CAST(floor((count(tot_ratio) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS q50, list_sort(list(CAST(tot_ratio AS DOUBLE)) FILTER (WHERE tot_ratio IS NOT NULL))[CAST(floor((count(tot_ratio) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, max(CAST(tot_ratio AS DOUBLE)) AS max
FROM zip_county_crosswalk
