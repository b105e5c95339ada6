-- Paid per taxpayer and month by the published table and by the payment feed.
WITH p AS (
  SELECT JSHSHIR_ANON AS taxpayer_id, YEAR AS year, MONTH AS month, SUM(COALESCE(UPL, 0)) AS published
  FROM dash_facts WHERE MONTH BETWEEN 1 AND 12 GROUP BY ALL),
once AS (SELECT DISTINCT payment_id, taxpayer_id, CAST(paid_at AS TIMESTAMP) + INTERVAL 5 HOUR AS local_time, amount
         FROM (SELECT payment_id, taxpayer_id, paid_at AT TIME ZONE 'UTC' AS paid_at, amount FROM payments)),
f AS (SELECT taxpayer_id, CAST(year(local_time) AS INTEGER) AS year, CAST(month(local_time) AS INTEGER) AS month, SUM(amount) AS received
      FROM once WHERE taxpayer_id IS NOT NULL GROUP BY ALL)
SELECT taxpayer_id, year, month, COALESCE(published, 0) AS published, COALESCE(received, 0) AS received,
       COALESCE(received, 0) - COALESCE(published, 0) AS difference,
       CASE WHEN received IS NULL THEN 'published' WHEN published IS NULL THEN 'feed' ELSE 'both' END AS found
FROM p FULL JOIN f USING (taxpayer_id, year, month)
