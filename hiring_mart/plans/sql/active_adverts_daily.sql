-- Distinct adverts open on each day.
WITH v AS (SELECT DISTINCT adverts.id AS id, (DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)) AS p, adverts.activeDays AS a FROM postings
           WHERE adverts IS NOT NULL AND adverts.id IS NOT NULL),
o AS (SELECT id, unnest(generate_series(p, p + (a - 1) * INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day FROM v
      WHERE p IS NOT NULL AND a >= 1)
SELECT CAST(day AS DATE) AS day, count(DISTINCT id) AS open_adverts FROM o GROUP BY ALL
