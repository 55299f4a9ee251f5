-- Applications before publication or after closing.
WITH a AS (SELECT DISTINCT * FROM (SELECT id, adverts.publicationDateTime AS pub, adverts.activeDays AS active_days, unnest(applicants) AS app FROM postings WHERE id IS NOT NULL) WHERE app IS NOT NULL AND app.firstName IS NOT NULL AND app.lastName IS NOT NULL AND app.age IS NOT NULL),
d AS (SELECT id, app.firstName AS firstName, app.lastName AS lastName, app.age AS age,
             (DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)) AS application_date, (DATE '1970-01-01' + CAST(floor((CASE WHEN regexp_matches(trim(pub), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(pub), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(pub), '^(-?[0-9]+)', 1) AS BIGINT) END) / 86400) AS INTEGER)) AS publication_date, active_days FROM a),
c AS (SELECT *, CASE WHEN application_date < publication_date THEN 'before_publication'
                     WHEN application_date >= publication_date + active_days THEN 'after_close' END AS category
      FROM d WHERE application_date IS NOT NULL AND publication_date IS NOT NULL AND active_days IS NOT NULL)
SELECT DISTINCT * FROM c WHERE category IS NOT NULL
