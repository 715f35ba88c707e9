-- Raw descriptions after every delivery: for each key (NULL equal to NULL), the rows
-- of the latest delivery holding it, with the lineage columns.
WITH latest AS (
    SELECT job_no, max(file_date) AS d
    FROM description_feed
    GROUP BY job_no
)
SELECT f.job_no, f.body, '' AS source_file, f.file_date AS ingestion_date
FROM description_feed f
JOIN latest l ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.file_date = l.d
