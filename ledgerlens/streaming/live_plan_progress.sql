-- Plan and collections per district and local month (UTC+5) once the whole feed has arrived.
WITH plan AS (SELECT DISTRICT_CODE AS district_code, YEAR AS year, MONTH AS month, SUM(COALESCE(NAC, 0)) AS plan
              FROM dash_facts WHERE MONTH BETWEEN 1 AND 12 GROUP BY ALL),
once AS (SELECT DISTINCT payment_id, district_code, amount,
                DATE '1970-01-01' + CAST(floor((epoch(paid_at) + 18000) / 86400) AS INTEGER) AS day FROM payments),
feed AS (SELECT district_code, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, SUM(amount) AS collected
         FROM once GROUP BY ALL)
SELECT district_code, year, month, CAST(COALESCE(plan, 0) AS DECIMAL(38,2)) AS plan,
       CAST(COALESCE(collected, 0) AS DECIMAL(38,2)) AS collected,
       CASE WHEN plan > 0 THEN CAST(COALESCE(collected, 0) AS DOUBLE) / CAST(plan AS DOUBLE) * 100 ELSE 0 END AS rate
FROM plan FULL JOIN feed USING (district_code, year, month)
