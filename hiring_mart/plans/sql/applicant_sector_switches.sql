-- Persons whose successive applications change sector.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, sector, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL),
e AS (SELECT DISTINCT app.firstName AS f, app.lastName AS l, app.age AS g, id, sector, (CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) AS s
      FROM a WHERE sector IS NOT NULL),
o AS (SELECT *, lag(sector) OVER (PARTITION BY f, l, g ORDER BY s, sector, id) AS prev FROM e WHERE s IS NOT NULL)
SELECT f AS firstName, l AS lastName, g AS age, count(*) AS entries, count(DISTINCT sector) AS sectors,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> sector THEN 1 ELSE 0 END) AS BIGINT) AS switches
FROM o GROUP BY ALL HAVING switches >= 1
