-- How many stored raw job rows each title correction matches.
WITH latest_jobs AS (
    SELECT f.*
    FROM job_feed f
    JOIN (SELECT job_no, comp_no, loc_no, sal_no, max(file_date) AS d FROM job_feed GROUP BY ALL) l
      ON f.job_no IS NOT DISTINCT FROM l.job_no AND f.comp_no IS NOT DISTINCT FROM l.comp_no
     AND f.loc_no IS NOT DISTINCT FROM l.loc_no AND f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
),
titles AS (SELECT trim(array_to_string(list_transform(string_split(lower(title), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS t, count(*) AS n FROM latest_jobs GROUP BY 1)
SELECT fx.wrong, fx."right", coalesce(titles.n, 0) AS rows
FROM title_fixes fx LEFT JOIN titles ON fx.wrong = titles.t
