-- uses: _catalog, _newest_columns
SELECT table_id, ordinal_position, column_name, sum(ballots)::BIGINT AS precedent_count,
       first(business_name ORDER BY ballots DESC, business_name) AS suggested_name,
       max(ballots) AS votes
FROM (SELECT table_id, ordinal_position, c.column_name, business_name, count(object_id) AS ballots
      FROM _catalog c
      LEFT JOIN (FROM _newest_columns WHERE business_name <> '' AND name_stem <> '') s
          ON name_stem = lower(regexp_replace(c.column_name, '[^A-Za-z0-9]', '', 'g'))
         AND s.parent_table <> c.parent_table
      GROUP BY ALL)
GROUP BY ALL
