-- Crosswalk codes zero-filled, longer values kept.
SELECT zip, county, CASE WHEN length(CAST(zip AS VARCHAR)) >= 5 THEN CAST(zip AS VARCHAR) ELSE lpad(CAST(zip AS VARCHAR), 5, '0') END AS zip_code,
       CASE WHEN length(CAST(county AS VARCHAR)) >= 5 THEN CAST(county AS VARCHAR) ELSE lpad(CAST(county AS VARCHAR), 5, '0') END AS county_fips
FROM zip_county_crosswalk
