-- uses: _newest_columns
WITH voted AS (
    SELECT name_stem, nullif(business_name, '') AS name, nullif(semantic_type, '') AS type,
           count(name) OVER (PARTITION BY name_stem, name) AS name_votes,
           count(type) OVER (PARTITION BY name_stem, type) AS type_votes
    FROM _newest_columns WHERE name_stem <> ''),
stems AS (
    SELECT name_stem, count(*) AS column_count,
           count(DISTINCT name) AS name_count, count(DISTINCT type) AS type_count,
           first(name ORDER BY name_votes DESC, name) AS usual_name,
           first(type ORDER BY type_votes DESC, type) AS usual_type
    FROM voted GROUP BY ALL)
SELECT stems.*, count(*) FILTER (name <> usual_name OR type <> usual_type) AS deviating_columns
FROM stems JOIN voted USING (name_stem)
WHERE name_count > 1 OR type_count > 1
GROUP BY ALL
