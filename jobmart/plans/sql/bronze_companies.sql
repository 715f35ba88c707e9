-- Raw companies after every delivery: for each key (NULL equal to NULL), the rows
-- of the latest delivery holding it, with the lineage columns.
WITH latest AS (
    SELECT comp_no, max(file_date) AS d
    FROM company_feed
    GROUP BY comp_no
)
SELECT f.comp_no, f.sector, f.size_band, f.comp_name, f.founded, '' AS source_file, f.file_date AS ingestion_date
FROM company_feed f
JOIN latest l ON f.comp_no IS NOT DISTINCT FROM l.comp_no AND f.file_date = l.d
