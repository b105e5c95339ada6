-- Headline figures of the whole fact table, scaled for display and rounded once.
WITH t AS (
  SELECT CAST(COALESCE(SUM(NAC), 0) AS DECIMAL(24,2)) AS accrued, CAST(COALESCE(SUM(UPL), 0) AS DECIMAL(24,2)) AS paid,
         COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers, COUNT(DISTINCT SECTOR_NAME) AS sectors
  FROM dash_facts)
SELECT CAST(round(CAST(accrued AS DECIMAL(26,2)) * CAST(0.000000001 AS DECIMAL(10,9)), 2) AS DECIMAL(38,2)) AS accrued_bln,
       CAST(round(CAST(paid AS DECIMAL(26,2)) * CAST(0.000000001 AS DECIMAL(10,9)), 2) AS DECIMAL(38,2)) AS paid_bln,
       CAST(CASE WHEN accrued > 0 THEN round(CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100, 1) ELSE 0 END AS DECIMAL(38,1)) AS rate,
       taxpayers,
       CAST(CASE WHEN taxpayers > 0 THEN round(CAST(paid AS DOUBLE) / taxpayers / 1000000, 1) ELSE 0 END AS DECIMAL(38,1)) AS paid_per_taxpayer_mln,
       CAST(round(CAST(accrued - paid AS DECIMAL(26,2)) * CAST(0.000000001 AS DECIMAL(10,9)), 2) AS DECIMAL(38,2)) AS gap_bln,
       CAST(CASE WHEN accrued > 0 THEN round(CAST(accrued - paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100, 1) ELSE 0 END AS DECIMAL(38,1)) AS gap_pct,
       sectors, CAST(round(accrued, 0) AS DECIMAL(38,0)) AS accrued_som, CAST(round(paid, 0) AS DECIMAL(38,0)) AS paid_som
FROM t
