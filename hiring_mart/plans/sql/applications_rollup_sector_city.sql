-- Applications by sector and city with sector subtotals and a total.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, sector, city, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL)
SELECT 2 AS level, sector, city, count(*) AS applications FROM a GROUP BY sector, city
UNION ALL SELECT 1, sector, NULL, count(DISTINCT (id, app)) FROM a GROUP BY sector
UNION ALL SELECT 0, NULL, NULL, count(DISTINCT (id, app)) FROM a
