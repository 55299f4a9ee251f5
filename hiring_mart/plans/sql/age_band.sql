-- Distinct applicant ages with their band.
SELECT age, CASE WHEN age < 0 THEN '60+' WHEN age <= 15 THEN '0 to 15' WHEN age <= 20 THEN '15 to 20'
            WHEN age <= 25 THEN '20 to 25' WHEN age <= 30 THEN '25 to 30' WHEN age <= 35 THEN '30 to 35'
            WHEN age <= 40 THEN '35 to 40' WHEN age <= 45 THEN '40 to 45' WHEN age <= 50 THEN '45 to 50'
            WHEN age <= 55 THEN '50 to 55' WHEN age <= 60 THEN '50 to 60' ELSE '60+' END AS age_range
FROM (SELECT DISTINCT a.age AS age FROM (SELECT unnest(applicants) AS a FROM postings) WHERE a.age IS NOT NULL)
