-- Processed skills after every delivery: one row per job and token of its latest list.
WITH latest AS (
    SELECT f.*
    FROM skill_feed f
    JOIN (SELECT job_id, max(file_date) AS d FROM skill_feed GROUP BY job_id) l
      ON f.job_id IS NOT DISTINCT FROM l.job_id AND f.file_date = l.d
),
arrays AS (
    SELECT job_id, file_date,
        string_split(regexp_replace(trim(regexp_replace(skills, 'n/a|\?\?\?|none|None|N/A', '', 'g'), ' '), ';|\||/|\s+', ',', 'g'), ',') AS skills_array
    FROM latest
    WHERE skills IS NOT NULL
)
SELECT job_id, skills_array, unnest(skills_array) AS skill, '' AS source_file, file_date AS ingestion_date,
    (SELECT max(file_date) FROM skill_feed) AS processed_date
FROM arrays
