-- Distinct complete (id, city, title, sector), numbered in that order.
SELECT id, city, title, sector,
       CAST(row_number() OVER (ORDER BY id NULLS FIRST, city NULLS FIRST, title NULLS FIRST, sector NULLS FIRST) AS INTEGER) AS key
FROM (SELECT DISTINCT id, city, title, sector FROM postings
      WHERE id IS NOT NULL AND city IS NOT NULL AND title IS NOT NULL AND sector IS NOT NULL)
