-- Delivered currency against the currency found in the salary text, over the raw salaries.
WITH latest AS (
    SELECT f.*
    FROM salary_feed f
    JOIN (SELECT sal_no, max(file_date) AS d FROM salary_feed GROUP BY sal_no) l
      ON f.sal_no IS NOT DISTINCT FROM l.sal_no AND f.file_date = l.d
),
pairs AS (
    SELECT
        CASE WHEN upper(trim(currency, ' ')) = '' THEN NULL ELSE upper(trim(currency, ' ')) END AS delivered,
        CASE WHEN contains(lower(pay_text), 'php') OR contains(pay_text, '₱') THEN 'PHP'
             WHEN contains(lower(pay_text), 'usd') OR contains(pay_text, '$') THEN 'USD' END AS detected
    FROM latest
)
SELECT delivered, detected, count(*) AS rows, coalesce(delivered = detected, false) AS agree
FROM pairs GROUP BY delivered, detected
