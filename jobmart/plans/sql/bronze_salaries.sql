-- Raw salaries after every delivery: for each key (NULL equal to NULL), the rows
-- of the latest delivery holding it, with the lineage columns.
WITH latest AS (
    SELECT sal_no, max(file_date) AS d
    FROM salary_feed
    GROUP BY sal_no
)
SELECT f.sal_no, f.pay_text, f.currency, f.pay_period, '' AS source_file, f.file_date AS ingestion_date
FROM salary_feed f
JOIN latest l ON f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
