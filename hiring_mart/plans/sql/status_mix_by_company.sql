-- Distinct adverts per company by status class.
WITH r AS (SELECT company, adverts.id AS aid,
                  CASE lower(trim(adverts.status)) WHEN 'active' THEN 'active' WHEN 'inactive' THEN 'inactive' ELSE 'other' END AS cls
           FROM postings WHERE company IS NOT NULL AND adverts.id IS NOT NULL)
SELECT company, count(DISTINCT aid) FILTER (WHERE cls = 'active') AS active_adverts,
       count(DISTINCT aid) FILTER (WHERE cls = 'inactive') AS inactive_adverts,
       count(DISTINCT aid) FILTER (WHERE cls = 'other') AS other_adverts
FROM r GROUP BY company
