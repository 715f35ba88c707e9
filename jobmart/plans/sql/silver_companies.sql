-- Processed companies after every delivery: the raw state cleansed.
WITH latest AS (
    SELECT f.*
    FROM company_feed f
    JOIN (SELECT comp_no, max(file_date) AS d FROM company_feed GROUP BY comp_no) l
      ON f.comp_no IS NOT DISTINCT FROM l.comp_no AND f.file_date = l.d
),
step1 AS (
    SELECT *,
        CASE WHEN trim(size_band, ' ') IN ('unknown', '??', '') THEN NULL ELSE size_band END AS size,
        array_to_string(list_transform(string_split(lower(trim(comp_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS titled,
        regexp_replace(trim(founded, ' '), '\.0$', '') AS year_text
    FROM latest
),
step2 AS (
    SELECT *,
        trim(string_split(size, '-')[1], ' ') AS low_text,
        trim(string_split(size, '-')[2], ' ') AS high_text,
        regexp_replace(CASE WHEN lower(titled) IN ('???', 'n/a') THEN NULL ELSE titled END,
                       '^(,|\.\.\.)|(\.\.\.|,+)$', '', 'g') AS stripped
    FROM step1
)
SELECT
    comp_no AS company_id,
    CASE WHEN lower(sector) IN ('n/a', '###', '?') THEN NULL ELSE regexp_replace(sector, 'Tech', 'Technology', 'g') END AS industry,
    size AS company_size,
    CASE WHEN lower(stripped) IN ('open-ai', 'openai', 'open ai') THEN 'OpenAI' ELSE stripped END AS company_name,
    CASE WHEN regexp_full_match(year_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(year_text) AS INTEGER) END AS founded_year,
    CASE WHEN regexp_full_match(low_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(low_text) AS INTEGER) END AS company_min_size,
    CASE WHEN regexp_full_match(high_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(high_text) AS INTEGER) END AS company_max_size,
    '' AS source_file,
    file_date AS ingestion_date,
    (SELECT max(file_date) FROM company_feed) AS processed_date
FROM step2
