-- Processed jobs after every delivery: ISO posting dates (seven padded layouts,
-- two-digit years expanded first) and title-cased, corrected titles.
WITH latest AS (
    SELECT f.*
    FROM job_feed f
    JOIN (SELECT job_no, comp_no, loc_no, sal_no, max(file_date) AS d FROM job_feed GROUP BY ALL) l
      ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.comp_no IS NOT DISTINCT FROM l.comp_no
     AND f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
),
prepared AS (
    SELECT *,
        trim(array_to_string(list_transform(string_split(lower(title), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS titled,
        regexp_replace(posted, '^([^-]{0,2})-([^-]{0,2})-([^-]{2})$', '\1-\2-20\3') AS expanded
    FROM latest
),
parsed AS (
    SELECT *,
        CASE WHEN lower(expanded) IN ('unknown', 'n/a', 'null', '??') THEN NULL ELSE coalesce(
            CASE WHEN regexp_full_match(expanded, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(expanded, '%m-%d-%Y') END,
            CASE WHEN regexp_full_match(expanded, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(expanded, '%m/%d/%Y') END,
            CASE WHEN regexp_full_match(expanded, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(expanded, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(expanded, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(expanded, '%Y/%m/%d') END,
            CASE WHEN regexp_full_match(expanded, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(expanded, '%B %d, %Y') END,
            CASE WHEN regexp_full_match(expanded, '[A-Za-z]{3} [0-9]{2} [0-9]{4}') THEN try_strptime(expanded, '%b %d %Y') END
        ) END AS post_ts
    FROM prepared
)
SELECT
    job_no AS job_id,
    coalesce(fx.right_title, p.titled) AS job_title,
    comp_no AS company_id,
    loc_no AS location_id,
    sal_no AS salary_id,
    strftime(post_ts::DATE, '%Y-%m-%d') AS post_date,
    '' AS source_file,
    file_date AS ingestion_date,
    (SELECT max(file_date) FROM job_feed) AS processed_date
FROM parsed p
LEFT JOIN (SELECT wrong, min("right") AS right_title FROM title_fixes GROUP BY wrong) fx ON p.titled = fx.wrong
