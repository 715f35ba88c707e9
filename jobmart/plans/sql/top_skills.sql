-- The 50 skills asked for by the most postings.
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
agg AS (SELECT skill, count(DISTINCT job_id) AS jobs, count(*) AS mentions FROM tokens GROUP BY skill)
SELECT skill, jobs, mentions, row_number() OVER (ORDER BY jobs DESC, skill ASC)::INTEGER AS rank
FROM agg ORDER BY jobs DESC, skill ASC LIMIT 50
