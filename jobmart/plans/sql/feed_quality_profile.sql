-- Per feed and column: rows, NULLs, blanks, placeholders and distinct values.
SELECT 'company_feed' AS feed, 'comp_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comp_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(comp_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(comp_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT comp_no) AS distinct_count
FROM company_feed
UNION ALL
SELECT 'company_feed' AS feed, 'sector' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sector IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(sector AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(sector AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT sector) AS distinct_count
FROM company_feed
UNION ALL
SELECT 'company_feed' AS feed, 'size_band' AS column_name, count(*) AS rows, count(*) FILTER (WHERE size_band IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(size_band AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(size_band AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT size_band) AS distinct_count
FROM company_feed
UNION ALL
SELECT 'company_feed' AS feed, 'comp_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comp_name IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(comp_name AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(comp_name AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT comp_name) AS distinct_count
FROM company_feed
UNION ALL
SELECT 'company_feed' AS feed, 'founded' AS column_name, count(*) AS rows, count(*) FILTER (WHERE founded IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(founded AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(founded AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT founded) AS distinct_count
FROM company_feed
UNION ALL
SELECT 'description_feed' AS feed, 'job_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(job_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(job_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT job_no) AS distinct_count
FROM description_feed
UNION ALL
SELECT 'description_feed' AS feed, 'body' AS column_name, count(*) AS rows, count(*) FILTER (WHERE body IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(body AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(body AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT body) AS distinct_count
FROM description_feed
UNION ALL
SELECT 'job_feed' AS feed, 'job_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(job_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(job_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT job_no) AS distinct_count
FROM job_feed
UNION ALL
SELECT 'job_feed' AS feed, 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(title AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(title AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT title) AS distinct_count
FROM job_feed
UNION ALL
SELECT 'job_feed' AS feed, 'comp_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comp_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(comp_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(comp_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT comp_no) AS distinct_count
FROM job_feed
UNION ALL
SELECT 'job_feed' AS feed, 'loc_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loc_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(loc_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(loc_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT loc_no) AS distinct_count
FROM job_feed
UNION ALL
SELECT 'job_feed' AS feed, 'sal_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sal_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(sal_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(sal_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT sal_no) AS distinct_count
FROM job_feed
UNION ALL
SELECT 'job_feed' AS feed, 'posted' AS column_name, count(*) AS rows, count(*) FILTER (WHERE posted IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(posted AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(posted AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT posted) AS distinct_count
FROM job_feed
UNION ALL
SELECT 'location_feed' AS feed, 'loc_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loc_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(loc_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(loc_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT loc_no) AS distinct_count
FROM location_feed
UNION ALL
SELECT 'location_feed' AS feed, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(city AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(city AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT city) AS distinct_count
FROM location_feed
UNION ALL
SELECT 'location_feed' AS feed, 'area' AS column_name, count(*) AS rows, count(*) FILTER (WHERE area IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(area AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(area AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT area) AS distinct_count
FROM location_feed
UNION ALL
SELECT 'location_feed' AS feed, 'ctry' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ctry IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(ctry AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(ctry AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT ctry) AS distinct_count
FROM location_feed
UNION ALL
SELECT 'salary_feed' AS feed, 'sal_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sal_no IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(sal_no AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(sal_no AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT sal_no) AS distinct_count
FROM salary_feed
UNION ALL
SELECT 'salary_feed' AS feed, 'pay_text' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pay_text IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(pay_text AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(pay_text AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT pay_text) AS distinct_count
FROM salary_feed
UNION ALL
SELECT 'salary_feed' AS feed, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE currency IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(currency AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(currency AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT currency) AS distinct_count
FROM salary_feed
UNION ALL
SELECT 'salary_feed' AS feed, 'pay_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pay_period IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(pay_period AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(pay_period AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT pay_period) AS distinct_count
FROM salary_feed
UNION ALL
SELECT 'skill_feed' AS feed, 'job_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_id IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(job_id AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(job_id AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT job_id) AS distinct_count
FROM skill_feed
UNION ALL
SELECT 'skill_feed' AS feed, 'skills' AS column_name, count(*) AS rows, count(*) FILTER (WHERE skills IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(CAST(skills AS VARCHAR), ' ') = '') AS blank_count,
    count(*) FILTER (WHERE lower(trim(CAST(skills AS VARCHAR), ' ')) IN ('unknown', 'n/a', 'na', '??', '???', '?', '###', 'null', 'none', 'tbd', 'year unknown')) AS placeholder_count,
    count(DISTINCT skills) AS distinct_count
FROM skill_feed
