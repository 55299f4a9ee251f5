-- Persons applying to at least five jobs.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, company, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL)
SELECT app.firstName AS firstName, app.lastName AS lastName, app.age AS age, count(DISTINCT id) AS jobs,
       count(DISTINCT company) AS companies, count(DISTINCT (id, app)) AS applications
FROM a GROUP BY ALL HAVING count(DISTINCT id) >= 5
