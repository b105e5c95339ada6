-- Latest payment of each local day (UTC+5), ties on paid_at to the larger payment id.
WITH u AS (SELECT DISTINCT payment_id, paid_at, amount FROM payments),
d AS (SELECT DATE '1970-01-01' + CAST(floor((epoch(paid_at) + 18000) / 86400) AS INTEGER) AS day, * FROM u)
SELECT day, payment_id, make_timestamp(epoch_us(paid_at)) AS paid_at, amount,
       CAST(amount AS DOUBLE) / 1000.0 AS amount_thousands
FROM d QUALIFY row_number() OVER (PARTITION BY day ORDER BY paid_at DESC, payment_id DESC) = 1
