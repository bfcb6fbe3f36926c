-- uses: _newest_columns
WITH RECURSIVE uses AS (
    SELECT name_stem, lower(regexp_replace(business_name, '[^A-Za-z0-9]', '', 'g')) AS meaning
    FROM _newest_columns WHERE name_stem <> ''),
stems AS (SELECT name_stem, count(*) AS column_count FROM uses GROUP BY ALL),
links AS (
    SELECT DISTINCT a.name_stem AS near, b.name_stem AS far
    FROM (SELECT DISTINCT * FROM uses) a JOIN (SELECT DISTINCT * FROM uses) b USING (meaning)
    WHERE meaning <> ''),
reach(name_stem, near) AS (
    SELECT name_stem, name_stem FROM stems
    UNION SELECT name_stem, far FROM reach JOIN links USING (near))
SELECT own.name_stem, own.column_count,
       first(near ORDER BY other.column_count DESC, near) AS canonical_stem, count(*) AS group_size
FROM stems own JOIN reach USING (name_stem) JOIN stems other ON other.name_stem = near
GROUP BY ALL
