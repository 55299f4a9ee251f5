-- Postings rows with exact copies removed.
SELECT DISTINCT id, adverts, benefits, company, sector, title, city, applicants FROM postings
