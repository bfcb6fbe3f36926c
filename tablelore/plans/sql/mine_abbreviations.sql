-- uses: _newest_columns
WITH aligned AS (
    SELECT lower(unnest(parts)) AS abbreviation, lower(unnest(words)) AS expansion
    FROM (SELECT regexp_extract_all(column_name, '[A-Za-z]+') AS parts,
                 regexp_extract_all(business_name, '[A-Za-z]+') AS words
          FROM _newest_columns)
    WHERE len(parts) = len(words)),
pairs AS (
    SELECT *, count(*) AS support, count(*) / sum(count(*)) OVER (PARTITION BY abbreviation) AS share
    FROM aligned GROUP BY abbreviation, expansion)
SELECT * FROM pairs
WHERE support >= 3 AND length(expansion) > length(abbreviation)
  AND expansion LIKE regexp_replace(abbreviation, '(.)', '\1%', 'g')
QUALIFY row_number() OVER (PARTITION BY abbreviation ORDER BY support DESC, expansion) = 1
