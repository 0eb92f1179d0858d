-- County rows with code and state.
SELECT * FROM county_reference WHERE fipscounty IS NOT NULL AND state IS NOT NULL
