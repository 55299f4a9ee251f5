-- Per person distinct skills across applications.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), s AS (SELECT app.firstName AS f, app.lastName AS l, app.age AS g, list_distinct(list_filter(coalesce(app.skills, []), lambda s: s IS NOT NULL)) AS k FROM a),
d AS (SELECT f, l, g, count(DISTINCT x) AS distinct_skills FROM (SELECT f, l, g, unnest(k) AS x FROM s) GROUP BY ALL)
SELECT s.f AS firstName, s.l AS lastName, s.g AS age, count(*) AS applications,
       coalesce(any_value(d.distinct_skills), 0) AS distinct_skills, CAST(max(len(k)) AS INTEGER) AS max_skills_in_one
FROM s LEFT JOIN d ON d.f = s.f AND d.l = s.l AND d.g = s.g GROUP BY ALL
