-- Complete adverts, epoch text to UTC date before de-duplication, numbered by all five columns.
WITH a AS (
  SELECT adverts.id AS id, adverts.activeDays AS activeDays, adverts.applyUrl AS applyUrl,
         adverts.publicationDateTime AS pub, adverts.status AS status
  FROM postings
  WHERE adverts IS NOT NULL AND adverts.id IS NOT NULL AND adverts.activeDays IS NOT NULL
    AND adverts.applyUrl IS NOT NULL AND adverts.publicationDateTime IS NOT NULL AND adverts.status IS NOT NULL
), s AS (
  SELECT id, activeDays, applyUrl, status,
         CASE WHEN regexp_matches(trim(pub), '^-?[0-9]+(\.[0-9]+)?$')
              THEN try_cast(regexp_extract(trim(pub), '^(-?[0-9]+)', 1) AS BIGINT) END AS secs
  FROM a
), d AS (
  SELECT DISTINCT id, activeDays, applyUrl,
         CASE WHEN secs BETWEEN -62135596800 AND 253402300799
              THEN DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) END AS publicationDateTime,
         status
  FROM s
)
SELECT id, activeDays, applyUrl, publicationDateTime, status,
       CAST(row_number() OVER (ORDER BY id NULLS FIRST, activeDays NULLS FIRST, applyUrl NULLS FIRST,
                               publicationDateTime NULLS FIRST, status NULLS FIRST) AS INTEGER) AS key
FROM d
