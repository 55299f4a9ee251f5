-- Violations of each posting and application rule.
WITH r AS (
  SELECT
    count(*) FILTER (WHERE id IS NULL) AS null_id,
    count(*) FILTER (WHERE adverts IS NULL) AS null_adverts,
    count(*) FILTER (WHERE adverts.id IS NULL) AS null_advert_id,
    count(*) FILTER (WHERE company IS NULL) AS null_company,
    count(*) FILTER (WHERE title IS NULL) AS null_title,
    count(*) FILTER (WHERE length(title) > 128) AS long_title,
    count(*) FILTER (WHERE adverts.status IS NOT NULL AND adverts.status NOT IN ('Active', 'Inactive')) AS bad_status,
    count(*) FILTER (WHERE adverts.publicationDateTime IS NOT NULL AND (CASE WHEN regexp_matches(trim(adverts.publicationDateTime), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(adverts.publicationDateTime), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS bad_publication_epoch,
    count(*) FILTER (WHERE list_contains(list_transform(benefits, lambda b: b IS NULL), true)) AS null_benefit_element,
    count(*) FILTER (WHERE applicants IS NULL) AS null_applicants,
    count(*) FILTER (WHERE len(applicants) = 0) AS empty_applicants,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS repeated_row
  FROM postings
), e AS (
  SELECT
    count(*) FILTER (WHERE app IS NULL) AS null_element,
    count(*) FILTER (WHERE app IS NOT NULL AND app.firstName IS NULL AND app.lastName IS NULL AND app.skills IS NULL
                      AND app.age IS NULL AND app.applicationDate IS NULL) AS all_fields_null,
    count(*) FILTER (WHERE app.age < 0 OR app.age > 100) AS age_out_of_range,
    count(*) FILTER (WHERE app.applicationDate IS NOT NULL AND (CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS bad_application_epoch,
    count(*) FILTER (WHERE (CASE WHEN regexp_matches(trim(app.applicationDate), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(app.applicationDate), '^(-?[0-9]+)', 1) AS BIGINT) END) < (CASE WHEN regexp_matches(trim(pub), '^-?[0-9]+(\.[0-9]+)?$') AND try_cast(regexp_extract(trim(pub), '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN try_cast(regexp_extract(trim(pub), '^(-?[0-9]+)', 1) AS BIGINT) END)) AS applied_before_publication
  FROM (SELECT adverts.publicationDateTime AS pub, unnest(applicants) AS app FROM postings)
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  UNPIVOT (SELECT * FROM r, e) ON COLUMNS(*) INTO NAME rule VALUE violations)
