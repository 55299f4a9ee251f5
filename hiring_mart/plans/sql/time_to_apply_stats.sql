-- Per sector statistics of days from publication to application.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, sector, adverts.publicationDateTime AS pub, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL),
d AS (SELECT DISTINCT id, app, sector, (CASE WHEN regexp_matches(trim(pub), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(pub), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(pub), '^(-?[0-9]+)', 1) AS BIGINT) END) AS ps, (CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) AS aps FROM a),
v AS (SELECT sector, (aps - ps) / 86400.0 AS delay FROM d WHERE sector IS NOT NULL AND ps IS NOT NULL AND aps IS NOT NULL)
SELECT sector, count(*) AS n, avg(delay) AS mean_days, quantile_disc(delay, 0.5) AS median_days,
       min(delay) AS min_days, max(delay) AS max_days, avg(CASE WHEN delay < 0 THEN 1.0 ELSE 0.0 END) AS share_before
FROM v GROUP BY sector
