-- Decoded entity codes.
SELECT entity_type_code,
       CASE WHEN entity_type_code = '1' THEN 'Individual'
            WHEN entity_type_code = '2' THEN 'Organization' ELSE 'Unknown' END AS provider_type
FROM npi_records
