-- Per district name in first-seen order: taxpayers, millions accrued and paid, rate, one decimal.
WITH g AS (
  SELECT DISTRICT_NAME AS district_name, COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers,
         SUM(COALESCE(NAC, 0)) AS acc, SUM(COALESCE(UPL, 0)) AS pay, MIN(line_no) AS first_line
  FROM dash_facts GROUP BY DISTRICT_NAME)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS position, district_name,
       CAST(taxpayers AS BIGINT) AS taxpayers,
       CAST(round(CAST(acc AS DECIMAL(38,8)) / 1000000, 1) AS DECIMAL(20,1)) AS accrued_mln,
       CAST(round(CAST(pay AS DECIMAL(38,8)) / 1000000, 1) AS DECIMAL(20,1)) AS paid_mln,
       CAST(CASE WHEN acc > 0 THEN round(CAST(pay AS DECIMAL(38,10)) * 100 / acc, 1) ELSE 0 END AS DECIMAL(10,1)) AS rate
FROM g ORDER BY position
