-- Applicant elements with their job id, flattened.
SELECT id, a.firstName AS firstName, a.lastName AS lastName, a.skills AS skills, a.age AS age, a.applicationDate AS applicationDate
FROM (SELECT id, unnest(applicants) AS a FROM postings WHERE applicants IS NOT NULL)
