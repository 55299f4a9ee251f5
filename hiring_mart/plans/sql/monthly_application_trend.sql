-- Applications per application month.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), d AS (SELECT app, (DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)) AS d FROM a)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS applications,
       count(*) FILTER (WHERE d = last_day(d)) AS month_end_applications,
       count(DISTINCT (app.firstName, app.lastName, app.age)) AS applicants
FROM d WHERE d IS NOT NULL GROUP BY ALL
