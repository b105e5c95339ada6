-- Amount, payments and paying taxpayers per local day (UTC+5) and district code.
WITH u AS (SELECT DISTINCT payment_id, paid_at, taxpayer_id, district_code, amount FROM payments)
SELECT DATE '1970-01-01' + CAST(floor((epoch(paid_at) + 18000) / 86400) AS INTEGER) AS day, district_code,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS amount, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(DISTINCT taxpayer_id) AS BIGINT) AS taxpayers
FROM u GROUP BY 1, 2
