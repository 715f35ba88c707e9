-- Postings per company name over the gold jobs and companies, most first.
WITH jobs AS (
    SELECT f.job_no AS job_id, f.comp_no AS company_id
    FROM job_feed f
    JOIN (SELECT job_no, comp_no, loc_no, sal_no, max(file_date) AS d FROM job_feed GROUP BY ALL) l
      ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.comp_no IS NOT DISTINCT FROM l.comp_no
     AND f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
),
latest AS (
    SELECT f.*
    FROM company_feed f
    JOIN (SELECT comp_no, max(file_date) AS d FROM company_feed GROUP BY comp_no) l
      ON f.comp_no IS NOT DISTINCT FROM l.comp_no AND f.file_date = l.d
),
named AS (
    SELECT comp_no,
        regexp_replace(CASE WHEN lower(t) IN ('???', 'n/a') THEN NULL ELSE t END, '^(,|\.\.\.)|(\.\.\.|,+)$', '', 'g') AS stripped
    FROM (SELECT comp_no, array_to_string(list_transform(string_split(lower(trim(comp_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS t FROM latest)
),
companies AS (
    SELECT comp_no AS company_id,
        CASE WHEN lower(stripped) IN ('open-ai', 'openai', 'open ai') THEN 'OpenAI' ELSE stripped END AS company_name
    FROM named
)
SELECT c.company_name, count(j.job_id) AS total_jobs
FROM jobs j
LEFT JOIN companies c ON j.company_id = c.company_id
GROUP BY c.company_name
ORDER BY total_jobs DESC
