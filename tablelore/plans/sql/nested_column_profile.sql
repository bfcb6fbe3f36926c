WITH items AS (SELECT unnest(goods) AS item FROM shippers),
found(field_path, value) AS (
    SELECT 'address', to_json(address)::VARCHAR FROM shippers
    UNION ALL SELECT 'address.street', address.street FROM shippers
    UNION ALL SELECT 'address.city', address.city FROM shippers
    UNION ALL SELECT 'address.state_cd', address.state_cd FROM shippers
    UNION ALL SELECT 'address.zip', address.zip FROM shippers
    UNION ALL SELECT 'phones', to_json(phones)::VARCHAR FROM shippers
    UNION ALL SELECT 'goods', to_json(goods)::VARCHAR FROM shippers
    UNION ALL SELECT 'phones[]', unnest(phones) FROM shippers
    UNION ALL SELECT 'goods[]', to_json(item)::VARCHAR FROM items
    UNION ALL SELECT 'goods[].kind', item.kind FROM items
    UNION ALL SELECT 'goods[].qty', item.qty::VARCHAR FROM items)
SELECT field_path, sum(seen)::BIGINT AS total_count, sum(filled)::BIGINT AS non_null_count,
       count(value) AS distinct_count, max(filled) AS top_frequency
FROM (SELECT *, count(*) AS seen, count(value) AS filled FROM found GROUP BY ALL)
GROUP BY ALL
