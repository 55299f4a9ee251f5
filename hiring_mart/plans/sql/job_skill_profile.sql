-- Per job applications, distinct skills and the most offered skill.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), j AS (SELECT id, count(*) AS applications FROM a GROUP BY id),
s AS (SELECT id, skill, count(*) AS n FROM (SELECT id, unnest(list_distinct(list_filter(coalesce(app.skills, []), lambda s: s IS NOT NULL))) AS skill FROM a) GROUP BY ALL),
b AS (SELECT id, count(*) AS distinct_skills, arg_min(skill, (-n, skill)) AS top_skill, max(n) AS top_n FROM s GROUP BY id)
SELECT j.id, applications, coalesce(distinct_skills, 0) AS distinct_skills, top_skill, top_n / applications AS top_skill_share
FROM j LEFT JOIN b USING (id)
