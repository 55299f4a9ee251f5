-- Rows of the staged postings, six dimensions and the benefit bridge.
WITH jobs AS (SELECT DISTINCT id, city, title, sector FROM postings
              WHERE id IS NOT NULL AND city IS NOT NULL AND title IS NOT NULL AND sector IS NOT NULL),
pairs AS (SELECT DISTINCT id, b FROM (SELECT id, unnest(benefits) AS b FROM postings) WHERE id IS NOT NULL AND b IS NOT NULL)
SELECT 'postings' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM postings
UNION ALL SELECT 'company_dim', count(DISTINCT company) FROM postings
UNION ALL SELECT 'job_dim', count(*) FROM jobs
UNION ALL SELECT 'advert_dim', count(*) FROM (
  SELECT DISTINCT adverts.id, adverts.activeDays, adverts.applyUrl, adverts.status,
         DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)
  FROM postings WHERE adverts.id IS NOT NULL AND adverts.activeDays IS NOT NULL AND adverts.applyUrl IS NOT NULL
    AND adverts.publicationDateTime IS NOT NULL AND adverts.status IS NOT NULL)
UNION ALL SELECT 'applicant_dim', count(*) FROM (
  SELECT DISTINCT a.firstName, a.lastName, a.age FROM (SELECT unnest(applicants) AS a FROM postings)
  WHERE a.firstName IS NOT NULL AND a.lastName IS NOT NULL AND a.age IS NOT NULL)
UNION ALL SELECT 'benefit_dim', count(*) FROM (SELECT DISTINCT unnest(benefits) FROM postings WHERE benefits IS NOT NULL)
UNION ALL SELECT 'skill_dim', count(DISTINCT s) FROM (
  SELECT unnest(a.skills) AS s FROM (SELECT unnest(applicants) AS a FROM postings) WHERE a IS NOT NULL)
UNION ALL SELECT 'job_benefit_bridge', count(*) FROM pairs JOIN jobs USING (id)
