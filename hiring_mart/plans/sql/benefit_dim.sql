-- Distinct benefit elements, a null element included, numbered by name with null first.
SELECT name, CAST(row_number() OVER (ORDER BY name NULLS FIRST) AS INTEGER) AS key
FROM (SELECT DISTINCT unnest(benefits) AS name FROM postings WHERE benefits IS NOT NULL)
