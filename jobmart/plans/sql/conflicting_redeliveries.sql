-- Keys delivered with several distinct versions of their row in one delivery.
SELECT 'company_feed' AS feed, file_date, comp_no AS key_value, count(*) AS versions
FROM (SELECT DISTINCT comp_no, sector, size_band, comp_name, founded, file_date FROM company_feed WHERE comp_no IS NOT NULL)
GROUP BY file_date, comp_no HAVING count(*) >= 2
UNION ALL
SELECT 'description_feed' AS feed, file_date, job_no AS key_value, count(*) AS versions
FROM (SELECT DISTINCT job_no, body, file_date FROM description_feed WHERE job_no IS NOT NULL)
GROUP BY file_date, job_no HAVING count(*) >= 2
UNION ALL
SELECT 'job_feed' AS feed, file_date, job_no AS key_value, count(*) AS versions
FROM (SELECT DISTINCT job_no, title, comp_no, loc_no, sal_no, posted, file_date FROM job_feed WHERE job_no IS NOT NULL)
GROUP BY file_date, job_no HAVING count(*) >= 2
UNION ALL
SELECT 'location_feed' AS feed, file_date, loc_no AS key_value, count(*) AS versions
FROM (SELECT DISTINCT loc_no, city, area, ctry, file_date FROM location_feed WHERE loc_no IS NOT NULL)
GROUP BY file_date, loc_no HAVING count(*) >= 2
UNION ALL
SELECT 'salary_feed' AS feed, file_date, sal_no AS key_value, count(*) AS versions
FROM (SELECT DISTINCT sal_no, pay_text, currency, pay_period, file_date FROM salary_feed WHERE sal_no IS NOT NULL)
GROUP BY file_date, sal_no HAVING count(*) >= 2
UNION ALL
SELECT 'skill_feed' AS feed, file_date, job_id AS key_value, count(*) AS versions
FROM (SELECT DISTINCT job_id, skills, file_date FROM skill_feed WHERE job_id IS NOT NULL)
GROUP BY file_date, job_id HAVING count(*) >= 2
