-- Applications per sector and publication year against the previous year.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, sector, CAST(year((DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER))) AS INTEGER) AS year, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL),
c AS (SELECT sector, year, count(*) AS applications FROM a WHERE sector IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT c.sector, c.year, c.applications, coalesce(p.applications, 0) AS prior_applications,
       CASE WHEN coalesce(p.applications, 0) <> 0 THEN (c.applications - p.applications) / p.applications END AS growth
FROM c LEFT JOIN c p ON p.sector = c.sector AND p.year = c.year - 1
