-- Share of a sector's jobs offering each benefit.
WITH r AS (SELECT * FROM postings WHERE id IS NOT NULL AND sector IS NOT NULL),
j AS (SELECT sector, count(DISTINCT id) AS jobs_in_sector FROM r GROUP BY sector),
b AS (SELECT sector, benefit, count(DISTINCT id) AS jobs_with
      FROM (SELECT sector, id, unnest(benefits) AS benefit FROM r) WHERE benefit IS NOT NULL GROUP BY ALL)
SELECT b.sector, benefit, jobs_with, jobs_in_sector, jobs_with / jobs_in_sector AS share FROM b JOIN j USING (sector)
