-- The current registry snapshot: per npi, its latest version.
SELECT npi, entity_type_code, provider_organization_name, provider_last_name, provider_first_name, provider_middle_name, provider_credential, provider_gender_code, is_sole_proprietor, practice_address_line_1, practice_city, practice_state, practice_postal_code, practice_country_code, practice_phone, taxonomy_code_1, taxonomy_switch_1, taxonomy_code_2, taxonomy_switch_2, taxonomy_code_3, taxonomy_switch_3, enumeration_date, last_update_date, deactivation_date, versions
FROM (
    SELECT *,
           CAST(count(*) OVER (PARTITION BY npi) AS BIGINT) AS versions,
           row_number() OVER (PARTITION BY npi ORDER BY last_update_date DESC NULLS LAST, entity_type_code DESC NULLS LAST, provider_organization_name DESC NULLS LAST, provider_last_name DESC NULLS LAST, provider_first_name DESC NULLS LAST, provider_middle_name DESC NULLS LAST, provider_credential DESC NULLS LAST, provider_gender_code DESC NULLS LAST, is_sole_proprietor DESC NULLS LAST, practice_address_line_1 DESC NULLS LAST, practice_city DESC NULLS LAST, practice_state DESC NULLS LAST, practice_postal_code DESC NULLS LAST, practice_country_code DESC NULLS LAST, practice_phone DESC NULLS LAST, taxonomy_code_1 DESC NULLS LAST, taxonomy_switch_1 DESC NULLS LAST, taxonomy_code_2 DESC NULLS LAST, taxonomy_switch_2 DESC NULLS LAST, taxonomy_code_3 DESC NULLS LAST, taxonomy_switch_3 DESC NULLS LAST, enumeration_date DESC NULLS LAST, deactivation_date DESC NULLS LAST) AS rn
    FROM npi_records
    WHERE npi IS NOT NULL
) ranked
WHERE rn = 1
