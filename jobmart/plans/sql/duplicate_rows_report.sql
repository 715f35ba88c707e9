-- Per feed and delivery: rows, distinct rows and exact duplicates.
SELECT 'company_feed' AS feed, file_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT comp_no, sector, size_band, comp_name, founded, file_date, count(*) AS n FROM company_feed GROUP BY ALL) GROUP BY file_date
UNION ALL
SELECT 'description_feed' AS feed, file_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT job_no, body, file_date, count(*) AS n FROM description_feed GROUP BY ALL) GROUP BY file_date
UNION ALL
SELECT 'job_feed' AS feed, file_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT job_no, title, comp_no, loc_no, sal_no, posted, file_date, count(*) AS n FROM job_feed GROUP BY ALL) GROUP BY file_date
UNION ALL
SELECT 'location_feed' AS feed, file_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT loc_no, city, area, ctry, file_date, count(*) AS n FROM location_feed GROUP BY ALL) GROUP BY file_date
UNION ALL
SELECT 'salary_feed' AS feed, file_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT sal_no, pay_text, currency, pay_period, file_date, count(*) AS n FROM salary_feed GROUP BY ALL) GROUP BY file_date
UNION ALL
SELECT 'skill_feed' AS feed, file_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT job_id, skills, file_date, count(*) AS n FROM skill_feed GROUP BY ALL) GROUP BY file_date
