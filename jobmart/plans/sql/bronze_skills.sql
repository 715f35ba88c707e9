-- Raw skills after every delivery: for each key (NULL equal to NULL), the rows
-- of the latest delivery holding it, with the lineage columns.
WITH latest AS (
    SELECT job_id, max(file_date) AS d
    FROM skill_feed
    GROUP BY job_id
)
SELECT f.job_id, f.skills, '' AS source_file, f.file_date AS ingestion_date
FROM skill_feed f
JOIN latest l ON f.job_id IS NOT DISTINCT FROM l.job_id AND f.file_date = l.d
