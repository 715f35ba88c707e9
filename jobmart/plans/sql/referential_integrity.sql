-- Per link between feeds: rows, NULL references, orphan rows and orphan ids.
SELECT 'job_feed.comp_no' AS link, count(*) AS rows,
    count(*) FILTER (WHERE comp_no IS NULL) AS null_refs,
    count(*) FILTER (WHERE comp_no IS NOT NULL AND comp_no NOT IN (SELECT comp_no FROM company_feed WHERE comp_no IS NOT NULL)) AS orphan_rows,
    count(DISTINCT comp_no) FILTER (WHERE comp_no IS NOT NULL AND comp_no NOT IN (SELECT comp_no FROM company_feed WHERE comp_no IS NOT NULL)) AS orphan_ids
FROM job_feed
UNION ALL
SELECT 'job_feed.loc_no' AS link, count(*) AS rows,
    count(*) FILTER (WHERE loc_no IS NULL) AS null_refs,
    count(*) FILTER (WHERE loc_no IS NOT NULL AND loc_no NOT IN (SELECT loc_no FROM location_feed WHERE loc_no IS NOT NULL)) AS orphan_rows,
    count(DISTINCT loc_no) FILTER (WHERE loc_no IS NOT NULL AND loc_no NOT IN (SELECT loc_no FROM location_feed WHERE loc_no IS NOT NULL)) AS orphan_ids
FROM job_feed
UNION ALL
SELECT 'job_feed.sal_no' AS link, count(*) AS rows,
    count(*) FILTER (WHERE sal_no IS NULL) AS null_refs,
    count(*) FILTER (WHERE sal_no IS NOT NULL AND sal_no NOT IN (SELECT sal_no FROM salary_feed WHERE sal_no IS NOT NULL)) AS orphan_rows,
    count(DISTINCT sal_no) FILTER (WHERE sal_no IS NOT NULL AND sal_no NOT IN (SELECT sal_no FROM salary_feed WHERE sal_no IS NOT NULL)) AS orphan_ids
FROM job_feed
UNION ALL
SELECT 'skill_feed.job_id' AS link, count(*) AS rows,
    count(*) FILTER (WHERE job_id IS NULL) AS null_refs,
    count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_no FROM job_feed WHERE job_no IS NOT NULL)) AS orphan_rows,
    count(DISTINCT job_id) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_no FROM job_feed WHERE job_no IS NOT NULL)) AS orphan_ids
FROM skill_feed
UNION ALL
SELECT 'description_feed.job_no' AS link, count(*) AS rows,
    count(*) FILTER (WHERE job_no IS NULL) AS null_refs,
    count(*) FILTER (WHERE job_no IS NOT NULL AND job_no NOT IN (SELECT job_no FROM job_feed WHERE job_no IS NOT NULL)) AS orphan_rows,
    count(DISTINCT job_no) FILTER (WHERE job_no IS NOT NULL AND job_no NOT IN (SELECT job_no FROM job_feed WHERE job_no IS NOT NULL)) AS orphan_ids
FROM description_feed
