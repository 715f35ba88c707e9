-- Postings asking for each pair of distinct skill tokens together.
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
tokens AS (SELECT * FROM skill_rows WHERE skill <> ''),
per_job AS (SELECT DISTINCT job_id, skill FROM tokens WHERE job_id IS NOT NULL)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs
FROM per_job a JOIN per_job b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY 1, 2
