-- Without lookahead: part the words first, then drop the last capital of a run that ends elsewhere.
WITH parted AS (
    SELECT *, regexp_extract_all(
        regexp_replace(
            regexp_replace(column_name, '([A-Z]?[a-z]+)', '_\1_', 'g'), '[A-Z]([^A-Za-z_])', '\1', 'g'),
        '[A-Za-z]+') AS camel_parts
    FROM schema_columns)
SELECT table_id, ordinal_position, column_name,
       array_to_string([
           coalesce(
               MAP {'id': 'ID', 'num': 'Number', 'qty': 'Quantity', 'amt': 'Amount', 'dt': 'Date',
                    'tm': 'Time', 'addr': 'Address', 'st': 'State', 'zip': 'ZIP Code', 'cd': 'Code',
                    'desc': 'Description', 'cat': 'Category', 'typ': 'Type', 'stat': 'Status',
                    'emp': 'Employee', 'cust': 'Customer', 'svc': 'Service', 'rev': 'Revenue',
                    'hrs': 'Hours', 'mins': 'Minutes', 'loc': 'Location', 'br': 'Branch',
                    'reg': 'Region'}[lower(part)],
               upper(part[:1]) || lower(part[2:]))
           FOR part IN CASE WHEN '_' IN column_name THEN string_split(column_name, '_')
                            WHEN len(camel_parts) > 0 THEN camel_parts ELSE [column_name] END
       ], ' ') AS readable_name
FROM parted
