-- Ten most listed skills per sector.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, sector, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), s AS (SELECT sector, unnest(list_distinct(list_filter(coalesce(app.skills, []), lambda s: s IS NOT NULL))) AS skill FROM a WHERE sector IS NOT NULL),
c AS (SELECT sector, skill, count(*) AS applications FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY applications DESC, skill) AS rank FROM c)
SELECT sector, CAST(rank AS INTEGER) AS rank, skill, applications FROM r WHERE rank <= 10
