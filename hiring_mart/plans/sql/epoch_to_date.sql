-- Epoch texts with their usable seconds and UTC date.
WITH v AS (
  SELECT 'publication' AS field, adverts.publicationDateTime AS text FROM postings WHERE adverts IS NOT NULL
  UNION ALL
  SELECT 'application', app.applicationDate FROM (SELECT unnest(applicants) AS app FROM postings) WHERE app IS NOT NULL
)
SELECT field, text, (CASE WHEN regexp_matches(trim(text), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(text), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(text), '^(-?[0-9]+)', 1) AS BIGINT) END) AS seconds,
       DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(text), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(text), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(text), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER) AS date
FROM v
