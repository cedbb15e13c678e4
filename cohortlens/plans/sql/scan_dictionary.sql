-- Dictionary field, form and type.
SELECT coalesce(field_name, '') AS field_name, coalesce(form_name, '') AS form_name, coalesce(field_type, '') AS field_type, field_order
FROM data_dictionary
