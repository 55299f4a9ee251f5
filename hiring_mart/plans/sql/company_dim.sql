-- Distinct non-null company names, numbered by name.
SELECT name, CAST(row_number() OVER (ORDER BY name NULLS FIRST) AS INTEGER) AS key
FROM (SELECT DISTINCT company AS name FROM postings WHERE company IS NOT NULL)
