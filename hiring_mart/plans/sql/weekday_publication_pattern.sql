-- Distinct (job, publication date) pairs per sheet day name.
WITH p AS (SELECT DISTINCT id, (DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)) AS d FROM postings WHERE id IS NOT NULL)
SELECT c.day_name, count(*) AS postings FROM p JOIN calendar_master c ON c.full_date = p.d WHERE p.d IS NOT NULL GROUP BY ALL
