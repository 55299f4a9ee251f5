-- Skills of applicant elements with job id and person.
SELECT id, firstName, lastName, age, unnest(skills) AS skill
FROM (SELECT id, a.firstName AS firstName, a.lastName AS lastName, a.age AS age, a.skills AS skills
      FROM (SELECT id, unnest(applicants) AS a FROM postings WHERE applicants IS NOT NULL))
WHERE skills IS NOT NULL
