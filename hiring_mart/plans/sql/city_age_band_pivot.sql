-- Applications by city and age band.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, city, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), b AS (SELECT city, CASE WHEN app.age < 0 THEN '60+' WHEN app.age <= 15 THEN '0 to 15' WHEN app.age <= 20 THEN '15 to 20' WHEN app.age <= 25 THEN '20 to 25' WHEN app.age <= 30 THEN '25 to 30' WHEN app.age <= 35 THEN '30 to 35' WHEN app.age <= 40 THEN '35 to 40' WHEN app.age <= 45 THEN '40 to 45' WHEN app.age <= 50 THEN '45 to 50' WHEN app.age <= 55 THEN '50 to 55' WHEN app.age <= 60 THEN '50 to 60' ELSE '60+' END AS b FROM a WHERE city IS NOT NULL)
SELECT city, count(*) FILTER (WHERE b = '0 to 15') AS band_0_15, count(*) FILTER (WHERE b = '15 to 20') AS band_15_20, count(*) FILTER (WHERE b = '20 to 25') AS band_20_25, count(*) FILTER (WHERE b = '25 to 30') AS band_25_30, count(*) FILTER (WHERE b = '30 to 35') AS band_30_35, count(*) FILTER (WHERE b = '35 to 40') AS band_35_40, count(*) FILTER (WHERE b = '40 to 45') AS band_40_45, count(*) FILTER (WHERE b = '45 to 50') AS band_45_50, count(*) FILTER (WHERE b = '50 to 55') AS band_50_55, count(*) FILTER (WHERE b = '50 to 60') AS band_50_60, count(*) FILTER (WHERE b = '60+') AS band_60_plus, count(*) AS total FROM b GROUP BY city
