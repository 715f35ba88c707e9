-- Postings delivered more than 30 days after their posting date.
WITH steps AS (SELECT job_no, file_date, regexp_replace(posted, '^([^-]{0,2})-([^-]{0,2})-([^-]{2})$', '\1-\2-20\3') AS e FROM job_feed WHERE job_no IS NOT NULL),
parsed AS (SELECT job_no, file_date, CASE WHEN lower(e) IN ('unknown', 'n/a', 'null', '??') THEN NULL ELSE coalesce(
            CASE WHEN regexp_full_match(e, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(e, '%m-%d-%Y') END,
            CASE WHEN regexp_full_match(e, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(e, '%m/%d/%Y') END,
            CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(e, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(e, '%Y/%m/%d') END,
            CASE WHEN regexp_full_match(e, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(e, '%B %d, %Y') END,
            CASE WHEN regexp_full_match(e, '[A-Za-z]{3} [0-9]{2} [0-9]{4}') THEN try_strptime(e, '%b %d %Y') END
        ) END::DATE AS post_date FROM steps)
SELECT DISTINCT job_no AS job_id, file_date, post_date, (file_date - post_date)::INTEGER AS lag_days
FROM parsed WHERE post_date IS NOT NULL AND file_date - post_date > 30
