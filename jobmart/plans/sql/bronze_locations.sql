-- Raw locations after every delivery: for each key (NULL equal to NULL), the rows
-- of the latest delivery holding it, with the lineage columns.
WITH latest AS (
    SELECT loc_no, max(file_date) AS d
    FROM location_feed
    GROUP BY loc_no
)
SELECT f.loc_no, f.city, f.area, f.ctry, '' AS source_file, f.file_date AS ingestion_date
FROM location_feed f
JOIN latest l ON f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.file_date = l.d
