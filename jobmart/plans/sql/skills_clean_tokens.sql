-- Per job, the distinct non-empty lower-cased tokens of its latest skill lists, with occurrences.
WITH latest_skills AS (
    SELECT f.*
    FROM skill_feed f
    JOIN (SELECT job_id, max(file_date) AS d FROM skill_feed GROUP BY job_id) l
      ON f.job_id IS NOT DISTINCT FROM l.job_id AND f.file_date = l.d
),
skill_rows AS (
    SELECT job_id, lower(trim(unnest(string_split(regexp_replace(trim(regexp_replace(skills, 'n/a|\?\?\?|none|None|N/A', '', 'g'), ' '), ';|\||/|\s+', ',', 'g'), ',')), ' ')) AS skill
    FROM latest_skills
    WHERE skills IS NOT NULL
),
tokens AS (SELECT * FROM skill_rows WHERE skill <> '')
SELECT job_id, skill, count(*) AS occurrences FROM tokens GROUP BY job_id, skill
