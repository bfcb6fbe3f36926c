SELECT column_name, place_value, count(*) AS frequency, g.meaning IS NOT NULL AS in_glossary,
       coalesce(g.meaning, place_value || if(column_name = 'origin_city', ' Location', ' Territory'))
           AS meaning
FROM (FROM moves UNPIVOT (place_value FOR column_name IN (origin_state, dest_state, origin_city)))
LEFT JOIN glossary g
    ON kind = if(column_name = 'origin_city', 'city', 'state')
   AND code = if(column_name = 'origin_city', lower(place_value), place_value)
GROUP BY column_name, place_value, g.meaning
