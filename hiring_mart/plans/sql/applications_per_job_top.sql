-- The 100 job ids with most applications, ties by id.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL), c AS (SELECT id, count(*) AS applications FROM a GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY applications DESC, id) AS INTEGER) AS rank, id, applications
FROM c ORDER BY applications DESC, id LIMIT 100
