-- Each person's first dated application.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), s AS (SELECT app.firstName AS f, app.lastName AS l, app.age AS g, id, (CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) AS s FROM a)
SELECT f AS firstName, l AS lastName, g AS age, arg_min(id, (s, id)) FILTER (WHERE s IS NOT NULL) AS first_id,
       make_timestamp(min(s) * 1000000) AS first_time, count(*) AS applications
FROM s GROUP BY ALL HAVING min(s) IS NOT NULL
