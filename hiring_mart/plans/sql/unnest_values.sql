-- Benefit elements with their job id.
SELECT id, unnest(benefits) AS benefit FROM postings WHERE benefits IS NOT NULL
