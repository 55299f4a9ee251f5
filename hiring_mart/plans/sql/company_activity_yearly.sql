-- Jobs, adverts and applications per company and publication year.
WITH r AS (SELECT *, CAST(year((DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER))) AS INTEGER) AS year FROM postings
           WHERE company IS NOT NULL AND id IS NOT NULL),
r2 AS (SELECT * FROM r WHERE year IS NOT NULL),
p AS (SELECT company, year, count(DISTINCT id) AS jobs, count(DISTINCT adverts.id) AS adverts FROM r2 GROUP BY ALL),
a AS (SELECT DISTINCT company, year, id, app FROM (SELECT company, year, id, unnest(applicants) AS app FROM r2)
      WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL),
c AS (SELECT company, year, count(*) AS applications FROM a GROUP BY ALL)
SELECT p.company, p.year, jobs, adverts, coalesce(applications, 0) AS applications
FROM p LEFT JOIN c ON c.company = p.company AND c.year = p.year
