-- Per feed and delivery: rows, NULL keys, newly seen and re-sent keys.
SELECT 'company_feed' AS feed, t.file_date, t.rows, t.null_keys,
    coalesce(s.new_keys, 0) AS new_keys, coalesce(s.resent_keys, 0) AS resent_keys
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE comp_no IS NULL) AS null_keys FROM company_feed GROUP BY file_date) t
LEFT JOIN (
    SELECT p.file_date, count(*) FILTER (WHERE p.file_date = fi.first) AS new_keys, count(*) FILTER (WHERE p.file_date > fi.first) AS resent_keys
    FROM (SELECT DISTINCT comp_no AS k, file_date FROM company_feed WHERE comp_no IS NOT NULL) p
    JOIN (SELECT comp_no AS k, min(file_date) AS first FROM company_feed WHERE comp_no IS NOT NULL GROUP BY comp_no) fi ON p.k = fi.k
    GROUP BY p.file_date
) s ON s.file_date = t.file_date
UNION ALL
SELECT 'description_feed' AS feed, t.file_date, t.rows, t.null_keys,
    coalesce(s.new_keys, 0) AS new_keys, coalesce(s.resent_keys, 0) AS resent_keys
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE job_no IS NULL) AS null_keys FROM description_feed GROUP BY file_date) t
LEFT JOIN (
    SELECT p.file_date, count(*) FILTER (WHERE p.file_date = fi.first) AS new_keys, count(*) FILTER (WHERE p.file_date > fi.first) AS resent_keys
    FROM (SELECT DISTINCT job_no AS k, file_date FROM description_feed WHERE job_no IS NOT NULL) p
    JOIN (SELECT job_no AS k, min(file_date) AS first FROM description_feed WHERE job_no IS NOT NULL GROUP BY job_no) fi ON p.k = fi.k
    GROUP BY p.file_date
) s ON s.file_date = t.file_date
UNION ALL
SELECT 'job_feed' AS feed, t.file_date, t.rows, t.null_keys,
    coalesce(s.new_keys, 0) AS new_keys, coalesce(s.resent_keys, 0) AS resent_keys
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE job_no IS NULL) AS null_keys FROM job_feed GROUP BY file_date) t
LEFT JOIN (
    SELECT p.file_date, count(*) FILTER (WHERE p.file_date = fi.first) AS new_keys, count(*) FILTER (WHERE p.file_date > fi.first) AS resent_keys
    FROM (SELECT DISTINCT job_no AS k, file_date FROM job_feed WHERE job_no IS NOT NULL) p
    JOIN (SELECT job_no AS k, min(file_date) AS first FROM job_feed WHERE job_no IS NOT NULL GROUP BY job_no) fi ON p.k = fi.k
    GROUP BY p.file_date
) s ON s.file_date = t.file_date
UNION ALL
SELECT 'location_feed' AS feed, t.file_date, t.rows, t.null_keys,
    coalesce(s.new_keys, 0) AS new_keys, coalesce(s.resent_keys, 0) AS resent_keys
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE loc_no IS NULL) AS null_keys FROM location_feed GROUP BY file_date) t
LEFT JOIN (
    SELECT p.file_date, count(*) FILTER (WHERE p.file_date = fi.first) AS new_keys, count(*) FILTER (WHERE p.file_date > fi.first) AS resent_keys
    FROM (SELECT DISTINCT loc_no AS k, file_date FROM location_feed WHERE loc_no IS NOT NULL) p
    JOIN (SELECT loc_no AS k, min(file_date) AS first FROM location_feed WHERE loc_no IS NOT NULL GROUP BY loc_no) fi ON p.k = fi.k
    GROUP BY p.file_date
) s ON s.file_date = t.file_date
UNION ALL
SELECT 'salary_feed' AS feed, t.file_date, t.rows, t.null_keys,
    coalesce(s.new_keys, 0) AS new_keys, coalesce(s.resent_keys, 0) AS resent_keys
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE sal_no IS NULL) AS null_keys FROM salary_feed GROUP BY file_date) t
LEFT JOIN (
    SELECT p.file_date, count(*) FILTER (WHERE p.file_date = fi.first) AS new_keys, count(*) FILTER (WHERE p.file_date > fi.first) AS resent_keys
    FROM (SELECT DISTINCT sal_no AS k, file_date FROM salary_feed WHERE sal_no IS NOT NULL) p
    JOIN (SELECT sal_no AS k, min(file_date) AS first FROM salary_feed WHERE sal_no IS NOT NULL GROUP BY sal_no) fi ON p.k = fi.k
    GROUP BY p.file_date
) s ON s.file_date = t.file_date
UNION ALL
SELECT 'skill_feed' AS feed, t.file_date, t.rows, t.null_keys,
    coalesce(s.new_keys, 0) AS new_keys, coalesce(s.resent_keys, 0) AS resent_keys
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE job_id IS NULL) AS null_keys FROM skill_feed GROUP BY file_date) t
LEFT JOIN (
    SELECT p.file_date, count(*) FILTER (WHERE p.file_date = fi.first) AS new_keys, count(*) FILTER (WHERE p.file_date > fi.first) AS resent_keys
    FROM (SELECT DISTINCT job_id AS k, file_date FROM skill_feed WHERE job_id IS NOT NULL) p
    JOIN (SELECT job_id AS k, min(file_date) AS first FROM skill_feed WHERE job_id IS NOT NULL GROUP BY job_id) fi ON p.k = fi.k
    GROUP BY p.file_date
) s ON s.file_date = t.file_date
