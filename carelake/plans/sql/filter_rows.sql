-- County rows in CA or without an area code.
SELECT * FROM county_reference WHERE state = 'CA' OR cbsa_code IS NULL
