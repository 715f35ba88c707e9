-- Per job and delivery after its first, the columns whose delivered values changed.
WITH long AS (
    SELECT job_no, file_date, 'title' AS column_name, CAST(title AS VARCHAR) AS v FROM job_feed WHERE job_no IS NOT NULL
UNION ALL
    SELECT job_no, file_date, 'comp_no' AS column_name, CAST(comp_no AS VARCHAR) AS v FROM job_feed WHERE job_no IS NOT NULL
UNION ALL
    SELECT job_no, file_date, 'loc_no' AS column_name, CAST(loc_no AS VARCHAR) AS v FROM job_feed WHERE job_no IS NOT NULL
UNION ALL
    SELECT job_no, file_date, 'sal_no' AS column_name, CAST(sal_no AS VARCHAR) AS v FROM job_feed WHERE job_no IS NOT NULL
UNION ALL
    SELECT job_no, file_date, 'posted' AS column_name, CAST(posted AS VARCHAR) AS v FROM job_feed WHERE job_no IS NOT NULL
),
vals AS (
    SELECT job_no, file_date, column_name,
        list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)) AS present,
        bool_or(v IS NULL) AS has_null
    FROM long GROUP BY ALL
),
arrays AS (
    SELECT job_no, file_date, column_name,
        CASE WHEN has_null THEN list_concat([NULL::VARCHAR], present) ELSE present END AS vals
    FROM vals
),
lagged AS (
    SELECT *, lag(vals) OVER (PARTITION BY job_no, column_name ORDER BY file_date) AS old_values FROM arrays
)
SELECT job_no AS job_id, file_date, column_name, old_values, vals AS new_values
FROM lagged
WHERE old_values IS NOT NULL AND old_values IS DISTINCT FROM vals
