-- Applications per age band within each sector.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, sector, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), c AS (SELECT sector, CASE WHEN app.age < 0 THEN '60+' WHEN app.age <= 15 THEN '0 to 15' WHEN app.age <= 20 THEN '15 to 20' WHEN app.age <= 25 THEN '20 to 25' WHEN app.age <= 30 THEN '25 to 30' WHEN app.age <= 35 THEN '30 to 35' WHEN app.age <= 40 THEN '35 to 40' WHEN app.age <= 45 THEN '40 to 45' WHEN app.age <= 50 THEN '45 to 50' WHEN app.age <= 55 THEN '50 to 55' WHEN app.age <= 60 THEN '50 to 60' ELSE '60+' END AS age_range, count(*) AS applications
  FROM a WHERE sector IS NOT NULL GROUP BY ALL)
SELECT sector, age_range, applications, applications / sum(applications) OVER (PARTITION BY sector) AS share FROM c
