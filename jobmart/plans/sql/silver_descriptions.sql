-- Processed descriptions after every delivery: markup, marker characters and noise tokens removed.
WITH latest AS (
    SELECT f.*
    FROM description_feed f
    JOIN (SELECT job_no, max(file_date) AS d FROM description_feed GROUP BY job_no) l
      ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.file_date = l.d
)
SELECT
    job_no AS job_id,
    regexp_replace(regexp_replace(body, '<[^>]*>|[*!#]', '', 'g'), '🎉|apply|&128512;', '', 'g') AS description_text,
    '' AS source_file,
    file_date AS ingestion_date,
    (SELECT max(file_date) FROM description_feed) AS processed_date
FROM latest
