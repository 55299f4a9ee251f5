-- Distinct non-null skills of every applicant element, numbered by name.
WITH e AS (SELECT unnest(applicants) AS a FROM postings),
     s AS (SELECT unnest(a.skills) AS name FROM e WHERE a IS NOT NULL)
SELECT name, CAST(row_number() OVER (ORDER BY name NULLS FIRST) AS INTEGER) AS key
FROM (SELECT DISTINCT name FROM s WHERE name IS NOT NULL)
