-- Daily panel once the whole feed has arrived: local day (UTC+5), amount, payments, paying taxpayers.
WITH u AS (SELECT DISTINCT payment_id, paid_at, taxpayer_id, amount FROM payments),
d AS (SELECT DATE '1970-01-01' + CAST(floor((epoch(paid_at) + 18000) / 86400) AS INTEGER) AS day, * FROM u)
SELECT day, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount, CAST(COUNT(DISTINCT payment_id) AS BIGINT) AS payments,
       CAST(COUNT(DISTINCT taxpayer_id) AS BIGINT) AS taxpayers
FROM d GROUP BY day
