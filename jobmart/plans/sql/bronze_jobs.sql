-- Raw jobs after every delivery: for each key (NULL equal to NULL), the rows
-- of the latest delivery holding it, with the lineage columns.
WITH latest AS (
    SELECT job_no, comp_no, loc_no, sal_no, max(file_date) AS d
    FROM job_feed
    GROUP BY job_no, comp_no, loc_no, sal_no
)
SELECT f.job_no, f.title, f.comp_no, f.loc_no, f.sal_no, f.posted, '' AS source_file, f.file_date AS ingestion_date
FROM job_feed f
JOIN latest l ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.comp_no IS NOT DISTINCT FROM l.comp_no AND f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
