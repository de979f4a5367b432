-- Final stores as an unprivileged viewer sees them: contact number masked, extension clear.
WITH stores_f AS (
  SELECT city,
         regexp_replace(regexp_replace(regexp_replace(contact_info, '^\s+|\s+$', '', 'g'),
                                       'x[0-9]{1,5}$', ''), '^(001-|\+1-)', '') AS contact_info,
         nullif(regexp_extract(contact_info, 'x([0-9]{1,5})$', 1), '') AS extension,
         region, store_id, store_manager, store_name
  FROM stores
  WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
    AND store_manager IS NOT NULL AND contact_info IS NOT NULL)
SELECT city, 'XXX-XXX-' || right(contact_info, 4) AS contact_info, extension, region, store_id,
       store_manager, store_name
FROM stores_f
