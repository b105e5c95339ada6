-- The landed feed: each payment once, all columns as received.
SELECT DISTINCT payment_id, make_timestamp(epoch_us(paid_at)) AS paid_at,
       make_timestamp(epoch_us(received_at)) AS received_at, taxpayer_id, district_code, tax_code, amount
FROM payments
