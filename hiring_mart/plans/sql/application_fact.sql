-- The keyed application fact, dated by advert publication.
WITH grain AS (
  SELECT DISTINCT job_id, pub_text, advert_id, company, app
  FROM (SELECT id AS job_id, adverts.publicationDateTime AS pub_text, adverts.id AS advert_id, company,
               unnest(applicants) AS app FROM postings)
  WHERE job_id IS NOT NULL AND pub_text IS NOT NULL AND advert_id IS NOT NULL AND company IS NOT NULL AND app IS NOT NULL
), dated AS (
  SELECT *,
    CASE WHEN secs BETWEEN -62135596800 AND 253402300799
         THEN DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) END AS publicationDate_key
  FROM (SELECT *, CASE WHEN regexp_matches(trim(pub_text), '^-?[0-9]+(\.[0-9]+)?$')
                       THEN try_cast(regexp_extract(trim(pub_text), '^(-?[0-9]+)', 1) AS BIGINT) END AS secs
        FROM grain)
), companies AS (
  SELECT name, row_number() OVER (ORDER BY name NULLS FIRST) AS key
  FROM (SELECT DISTINCT company AS name FROM postings WHERE company IS NOT NULL)
), jobs AS (
  SELECT id, row_number() OVER (ORDER BY id NULLS FIRST, city NULLS FIRST, title NULLS FIRST, sector NULLS FIRST) AS key
  FROM (SELECT DISTINCT id, city, title, sector FROM postings
        WHERE id IS NOT NULL AND city IS NOT NULL AND title IS NOT NULL AND sector IS NOT NULL)
), people AS (
  SELECT firstName, lastName, age,
         row_number() OVER (ORDER BY firstName NULLS FIRST, lastName NULLS FIRST, age NULLS FIRST) AS key
  FROM (SELECT DISTINCT a.firstName AS firstName, a.lastName AS lastName, a.age AS age
        FROM (SELECT unnest(applicants) AS a FROM postings)
        WHERE a.firstName IS NOT NULL AND a.lastName IS NOT NULL AND a.age IS NOT NULL)
), adverts AS (
  SELECT id, row_number() OVER (ORDER BY id NULLS FIRST, activeDays NULLS FIRST, applyUrl NULLS FIRST,
                                pd NULLS FIRST, status NULLS FIRST) AS key
  FROM (SELECT DISTINCT id, activeDays, applyUrl, status,
               CASE WHEN secs BETWEEN -62135596800 AND 253402300799
                    THEN DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) END AS pd
        FROM (SELECT adverts.id AS id, adverts.activeDays AS activeDays, adverts.applyUrl AS applyUrl,
                     adverts.status AS status,
                     CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$')
                          THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END AS secs
              FROM postings
              WHERE adverts IS NOT NULL AND adverts.id IS NOT NULL AND adverts.activeDays IS NOT NULL
                AND adverts.applyUrl IS NOT NULL AND adverts.publicationDateTime IS NOT NULL AND adverts.status IS NOT NULL))
), keyed AS (
  SELECT d.job_id, d.app, d.publicationDate_key, c.key AS company_key, j.key AS job_key, p.key AS applicant_key,
         a.key AS advert_key,
         row_number() OVER (ORDER BY d.publicationDate_key NULLS FIRST, c.key, j.key, p.key, a.key,
                                     d.app.applicationDate NULLS FIRST, d.app.skills NULLS FIRST, d.pub_text NULLS FIRST) AS key
  FROM dated d
  JOIN companies c ON c.name = d.company
  JOIN jobs j ON j.id = d.job_id
  JOIN people p ON p.firstName = d.app.firstName AND p.lastName = d.app.lastName AND p.age = d.app.age
  JOIN adverts a ON a.id = d.advert_id
)
SELECT publicationDate_key, CAST(company_key AS INTEGER) AS company_key, CAST(job_key AS INTEGER) AS job_key,
       CAST(applicant_key AS INTEGER) AS applicant_key, CAST(advert_key AS INTEGER) AS advert_key,
       CAST(key AS INTEGER) AS key
FROM keyed
