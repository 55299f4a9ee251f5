-- Job ids with differing versions and the fields that differ.
WITH r AS (SELECT * FROM postings WHERE id IS NOT NULL),
g AS (
  SELECT id, count(DISTINCT (adverts, benefits, company, sector, title, city, applicants)) AS versions, count(*) AS n_rows,
         count(DISTINCT row(adverts)) > 1 AS d_adverts, count(DISTINCT row(benefits)) > 1 AS d_benefits,
         count(DISTINCT row(company)) > 1 AS d_company, count(DISTINCT row(sector)) > 1 AS d_sector,
         count(DISTINCT row(title)) > 1 AS d_title, count(DISTINCT row(city)) > 1 AS d_city,
         count(DISTINCT row(applicants)) > 1 AS d_applicants
  FROM r GROUP BY id
)
SELECT id, versions, n_rows,
       list_sort(list_filter([CASE WHEN d_adverts THEN 'adverts' END, CASE WHEN d_benefits THEN 'benefits' END,
                              CASE WHEN d_company THEN 'company' END, CASE WHEN d_sector THEN 'sector' END,
                              CASE WHEN d_title THEN 'title' END, CASE WHEN d_city THEN 'city' END,
                              CASE WHEN d_applicants THEN 'applicants' END], lambda x: x IS NOT NULL)) AS differing_fields
FROM g WHERE versions >= 2
