-- Postings per posting month of the processed jobs.
WITH latest_jobs AS (
    SELECT f.*
    FROM job_feed f
    JOIN (SELECT job_no, comp_no, loc_no, sal_no, max(file_date) AS d FROM job_feed GROUP BY ALL) l
      ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.comp_no IS NOT DISTINCT FROM l.comp_no
     AND f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
),
job_steps AS (
    SELECT *, trim(array_to_string(list_transform(string_split(lower(title), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS titled, regexp_replace(posted, '^([^-]{0,2})-([^-]{0,2})-([^-]{2})$', '\1-\2-20\3') AS e
    FROM latest_jobs
),
jobs AS (
    SELECT job_no AS job_id, coalesce(fx.right_title, s.titled) AS job_title, comp_no AS company_id,
        loc_no AS location_id, sal_no AS salary_id, strftime(CASE WHEN lower(e) IN ('unknown', 'n/a', 'null', '??') THEN NULL ELSE coalesce(
            CASE WHEN regexp_full_match(e, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(e, '%m-%d-%Y') END,
            CASE WHEN regexp_full_match(e, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(e, '%m/%d/%Y') END,
            CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(e, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(e, '%Y/%m/%d') END,
            CASE WHEN regexp_full_match(e, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(e, '%B %d, %Y') END,
            CASE WHEN regexp_full_match(e, '[A-Za-z]{3} [0-9]{2} [0-9]{4}') THEN try_strptime(e, '%b %d %Y') END
        ) END::DATE, '%Y-%m-%d') AS post_date, file_date AS ingestion_date
    FROM job_steps s
    LEFT JOIN (SELECT wrong, min("right") AS right_title FROM title_fixes GROUP BY wrong) fx ON s.titled = fx.wrong
)
SELECT substr(post_date, 1, 7) AS month, count(*) AS rows, count(DISTINCT job_id) AS distinct_jobs
FROM jobs GROUP BY 1
