-- Processed locations after every delivery: the six ordered location rules.
WITH latest AS (
    SELECT f.*
    FROM location_feed f
    JOIN (SELECT loc_no, max(file_date) AS d FROM location_feed GROUP BY loc_no) l
      ON f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.file_date = l.d
),
r1 AS (
    SELECT *, CASE WHEN lower(city) LIKE 'ph%' OR lower(city) LIKE '%ph' THEN 'Philippines' ELSE ctry END AS c1
    FROM latest
),
r2 AS (SELECT *, CASE WHEN lower(c1) LIKE 'ph%' THEN 'APAC' ELSE area END AS g2 FROM r1),
r3 AS (
    SELECT *, CASE WHEN lower(c1) LIKE 'ph%' THEN 'Philippines'
                   WHEN lower(c1) LIKE '%worldwide%' THEN 'Worldwide'
                   WHEN c1 IN ('###', '') THEN NULL ELSE c1 END AS c3
    FROM r2
),
r4 AS (
    SELECT *, CASE WHEN lower(c3) LIKE '%uk%' THEN 'EMEA'
                   WHEN lower(c3) LIKE 'us%' THEN 'AMER'
                   WHEN lower(g2) IN ('na', '?') THEN NULL ELSE g2 END AS g4
    FROM r3
),
r6 AS (
    SELECT *, array_to_string(list_transform(string_split(lower(
               CASE WHEN lower(city) LIKE '%mn%' OR lower(city) LIKE '%manila%' OR lower(city) LIKE '%mnl%' THEN 'Manila'
                    WHEN lower(city) LIKE '%cebu%' THEN 'Cebu' ELSE city END), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city6
    FROM r4
)
SELECT
    loc_no AS location_id,
    CASE WHEN city6 = '' THEN NULL ELSE city6 END AS city_name,
    regexp_replace(g4, '(?i)global', 'Global', 'g') AS region,
    c3 AS country,
    '' AS source_file,
    file_date AS ingestion_date,
    (SELECT max(file_date) FROM location_feed) AS processed_date
FROM r6
