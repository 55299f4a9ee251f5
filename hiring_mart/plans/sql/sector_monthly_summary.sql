-- Monthly postings, applications, applicants and median days to apply per sector.
WITH r AS (SELECT *, (DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)) AS pd FROM postings WHERE id IS NOT NULL),
r2 AS (SELECT *, date_trunc('month', pd) AS month FROM r WHERE pd IS NOT NULL),
p AS (SELECT sector, month, count(DISTINCT id) AS postings FROM r2 GROUP BY ALL),
a AS (SELECT DISTINCT sector, month, pd, id, app FROM (SELECT sector, month, pd, id, unnest(applicants) AS app FROM r2)
      WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL),
c AS (SELECT sector, month, count(DISTINCT (id, app)) AS applications,
             count(DISTINCT (app.firstName, app.lastName, app.age)) AS applicants,
             quantile_disc((DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)) - pd, 0.5) AS med FROM a GROUP BY ALL)
SELECT p.sector, CAST(p.month AS DATE) AS month, postings, coalesce(applications, 0) AS applications,
       coalesce(applicants, 0) AS applicants, CAST(med AS INTEGER) AS median_days_to_apply
FROM p LEFT JOIN c ON c.sector IS NOT DISTINCT FROM p.sector AND c.month = p.month
