-- The first 20 postings in a fixed order, flattened.
SELECT id, company, sector, title, city, CAST(len(benefits) AS INTEGER) AS n_benefits,
       CAST(len(applicants) AS INTEGER) AS n_applicants
FROM postings
ORDER BY id NULLS FIRST, company NULLS FIRST, sector NULLS FIRST, title NULLS FIRST, city NULLS FIRST,
         n_benefits NULLS FIRST, n_applicants NULLS FIRST
LIMIT 20
