-- Postings rows occurring more than once, with their copy counts.
SELECT id, count(*) AS copies FROM postings
GROUP BY id, adverts, benefits, company, sector, title, city, applicants HAVING count(*) >= 2
