-- Crosswalk codes padded and cut to five characters.
SELECT zip, county, lpad(CAST(zip AS VARCHAR), 5, '0') AS zip_code,
       lpad(CAST(county AS VARCHAR), 5, '0') AS county_fips
FROM zip_county_crosswalk
