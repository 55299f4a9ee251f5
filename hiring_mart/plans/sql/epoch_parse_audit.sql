-- Epoch texts of adverts and applications by how they parse.
WITH v AS (
  SELECT 'publication' AS field, adverts.publicationDateTime AS t FROM postings WHERE adverts IS NOT NULL
  UNION ALL
  SELECT 'application', app.applicationDate FROM (SELECT unnest(applicants) AS app FROM postings) WHERE app IS NOT NULL
), n AS (
  SELECT field, t, try_cast(regexp_extract(trim(t), '^(-?[0-9]+)', 1) AS BIGINT) AS s FROM v
)
SELECT field,
  CASE WHEN t IS NULL THEN 'null'
       WHEN regexp_matches(t, '^-?[0-9]+$') AND s BETWEEN -62135596800 AND 253402300799 THEN 'plain'
       WHEN regexp_matches(trim(t), '^-?[0-9]+$') AND s BETWEEN -62135596800 AND 253402300799 THEN 'padded'
       WHEN regexp_matches(trim(t), '^-?[0-9]+\.[0-9]+$') AND s BETWEEN -62135596800 AND 253402300799 THEN 'fraction'
       WHEN regexp_matches(trim(t), '^-?[0-9]+(\.[0-9]+)?$') THEN 'out_of_range'
       ELSE 'unparsable' END AS category,
  count(*) AS n_values
FROM n GROUP BY ALL
