-- Distinct non-null (job id, benefit) pairs resolved to job and benefit keys.
WITH jobs AS (
  SELECT id, row_number() OVER (ORDER BY id NULLS FIRST, city NULLS FIRST, title NULLS FIRST, sector NULLS FIRST) AS key
  FROM (SELECT DISTINCT id, city, title, sector FROM postings
        WHERE id IS NOT NULL AND city IS NOT NULL AND title IS NOT NULL AND sector IS NOT NULL)
), benefits AS (
  SELECT name, row_number() OVER (ORDER BY name NULLS FIRST) AS key
  FROM (SELECT DISTINCT unnest(benefits) AS name FROM postings WHERE benefits IS NOT NULL)
), pairs AS (
  SELECT DISTINCT id, b FROM (SELECT id, unnest(benefits) AS b FROM postings) WHERE id IS NOT NULL AND b IS NOT NULL
)
SELECT CAST(j.key AS INTEGER) AS job_key, CAST(be.key AS INTEGER) AS benefit_key
FROM pairs p JOIN jobs j ON j.id = p.id JOIN benefits be ON be.name = p.b
