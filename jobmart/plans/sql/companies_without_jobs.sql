-- Delivered companies no posting refers to, with their first delivery.
WITH latest_companies AS (
    SELECT f.*
    FROM company_feed f
    JOIN (SELECT comp_no, max(file_date) AS d FROM company_feed GROUP BY comp_no) l
      ON f.comp_no IS NOT DISTINCT FROM l.comp_no AND f.file_date = l.d
),
company_steps AS (
    SELECT *,
        CASE WHEN trim(size_band, ' ') IN ('unknown', '??', '') THEN NULL ELSE size_band END AS size,
        array_to_string(list_transform(string_split(lower(trim(comp_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS titled
    FROM latest_companies
),
company_steps2 AS (
    SELECT *,
        trim(string_split(size, '-')[1], ' ') AS low_text,
        trim(string_split(size, '-')[2], ' ') AS high_text,
        regexp_replace(CASE WHEN lower(titled) IN ('???', 'n/a') THEN NULL ELSE titled END,
                       '^(,|\.\.\.)|(\.\.\.|,+)$', '', 'g') AS stripped
    FROM company_steps
),
companies AS (
    SELECT
        comp_no AS company_id,
        CASE WHEN lower(sector) IN ('n/a', '###', '?') THEN NULL ELSE regexp_replace(sector, 'Tech', 'Technology', 'g') END AS industry,
        CASE WHEN lower(stripped) IN ('open-ai', 'openai', 'open ai') THEN 'OpenAI' ELSE stripped END AS company_name,
        CASE WHEN regexp_full_match(low_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(low_text) AS INTEGER) END AS company_min_size,
        CASE WHEN regexp_full_match(high_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(high_text) AS INTEGER) END AS company_max_size
    FROM company_steps2
),
latest_jobs AS (
    SELECT f.*
    FROM job_feed f
    JOIN (SELECT job_no, comp_no, loc_no, sal_no, max(file_date) AS d FROM job_feed GROUP BY ALL) l
      ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.comp_no IS NOT DISTINCT FROM l.comp_no
     AND f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
),
job_steps AS (
    SELECT *, trim(array_to_string(list_transform(string_split(lower(title), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS titled, regexp_replace(posted, '^([^-]{0,2})-([^-]{0,2})-([^-]{2})$', '\1-\2-20\3') AS e
    FROM latest_jobs
),
jobs AS (
    SELECT job_no AS job_id, coalesce(fx.right_title, s.titled) AS job_title, comp_no AS company_id,
        loc_no AS location_id, sal_no AS salary_id, strftime(CASE WHEN lower(e) IN ('unknown', 'n/a', 'null', '??') THEN NULL ELSE coalesce(
            CASE WHEN regexp_full_match(e, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(e, '%m-%d-%Y') END,
            CASE WHEN regexp_full_match(e, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(e, '%m/%d/%Y') END,
            CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(e, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(e, '%Y/%m/%d') END,
            CASE WHEN regexp_full_match(e, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(e, '%B %d, %Y') END,
            CASE WHEN regexp_full_match(e, '[A-Za-z]{3} [0-9]{2} [0-9]{4}') THEN try_strptime(e, '%b %d %Y') END
        ) END::DATE, '%Y-%m-%d') AS post_date, file_date AS ingestion_date
    FROM job_steps s
    LEFT JOIN (SELECT wrong, min("right") AS right_title FROM title_fixes GROUP BY wrong) fx ON s.titled = fx.wrong
)
SELECT c.company_id, min(c.company_name) AS company_name,
    (SELECT min(file_date) FROM company_feed f WHERE f.comp_no = c.company_id) AS first_delivery
FROM companies c
WHERE c.company_id IS NOT NULL AND c.company_id NOT IN (SELECT company_id FROM jobs WHERE company_id IS NOT NULL)
GROUP BY c.company_id
