-- Applications listing each pair of skills together.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), s AS (SELECT id, app, unnest(list_distinct(list_filter(coalesce(app.skills, []), lambda s: s IS NOT NULL))) AS skill FROM a)
SELECT x.skill AS skill_a, y.skill AS skill_b, count(*) AS applications
FROM s x JOIN s y ON x.id = y.id AND x.app = y.app AND x.skill < y.skill GROUP BY ALL
