-- Processed salaries after every delivery. Each delivery's rows are parsed,
-- de-duplicated and stripped of amountless rows; a key keeps the rows of its
-- latest delivery that still had some, stamped with the last run that wrote them.
WITH parsed AS (
    SELECT
        sal_no AS salary_id,
        CASE WHEN contains(lower(pay_text), 'php') OR contains(pay_text, '₱') THEN 'PHP'
             WHEN contains(lower(pay_text), 'usd') OR contains(pay_text, '$') THEN 'USD' END AS currency_type,
        array_to_string(list_transform(string_split(lower(
            CASE WHEN regexp_matches(pay_text, 'month|per\s*mo') THEN 'Monthly' ELSE pay_period END), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS period_titled,
        trim(regexp_replace(lower(pay_text), 'php|₱|usd|\$|per|mo|month|/|nth', '', 'g'), ' ') AS amount_raw,
        file_date
    FROM salary_feed
),
amounts AS (
    SELECT *,
        CASE WHEN amount_raw IN ('na', 'unknown', 'n/a', '??') THEN NULL ELSE amount_raw END AS amount
    FROM parsed
),
split AS (
    SELECT *,
        CASE WHEN contains(amount, '-') THEN string_split(amount, '-')[1] ELSE amount END AS low_text,
        CASE WHEN contains(amount, '-') THEN string_split(amount, '-')[2] END AS high_text
    FROM amounts
),
cleaned AS (
    SELECT DISTINCT
        salary_id,
        CASE WHEN regexp_full_match(trim(low_text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(low_text, ' ') AS DOUBLE) END AS salary,
        currency_type,
        CASE WHEN period_titled IN ('??', 'na', 'n/a') THEN NULL ELSE period_titled END AS range_info,
        CASE WHEN regexp_full_match(trim(high_text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(high_text, ' ') AS DOUBLE) END AS max_salary,
        currency_type IS NULL AS currency_inferred,
        '' AS source_file,
        file_date AS ingestion_date
    FROM split
),
kept AS (SELECT * FROM cleaned WHERE salary IS NOT NULL OR max_salary IS NOT NULL),
best AS (SELECT salary_id, max(ingestion_date) AS d FROM kept GROUP BY salary_id),
after_best AS (
    SELECT b.salary_id, b.d, min(f.file_date) AS next_delivery
    FROM best b
    LEFT JOIN salary_feed f ON f.sal_no IS NOT DISTINCT FROM b.salary_id AND f.file_date > b.d
    GROUP BY b.salary_id, b.d
),
runs AS (SELECT DISTINCT file_date AS run FROM salary_feed),
stamped AS (
    SELECT a.salary_id, a.d,
        CASE WHEN a.next_delivery IS NULL THEN (SELECT max(run) FROM runs)
             ELSE (SELECT max(run) FROM runs WHERE run < a.next_delivery) END AS processed_date
    FROM after_best a
)
SELECT k.*, s.processed_date
FROM kept k
JOIN stamped s ON k.salary_id IS NOT DISTINCT FROM s.salary_id AND k.ingestion_date = s.d
