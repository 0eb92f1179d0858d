-- Provider display names.
SELECT npi, entity_type_code,
       CASE WHEN entity_type_code = '1' THEN provider_first_name || ' ' || provider_last_name
            ELSE provider_organization_name END AS provider_name
FROM npi_records
