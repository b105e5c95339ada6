-- Headline figures of the whole fact table.
WITH t AS (
  SELECT CAST(COALESCE(SUM(COALESCE(NAC, 0)), 0) AS DECIMAL(38,2)) AS accrued,
         CAST(COALESCE(SUM(COALESCE(UPL, 0)), 0) AS DECIMAL(38,2)) AS paid,
         COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers,
         COUNT(DISTINCT SECTOR_NAME) AS sectors
  FROM dash_facts)
SELECT accrued, paid,
       CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate,
       taxpayers, sectors,
       CAST(accrued - paid AS DECIMAL(38,2)) AS gap,
       CASE WHEN accrued > 0 THEN CAST(accrued - paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS gap_pct,
       CASE WHEN taxpayers > 0 THEN CAST(paid AS DOUBLE) / CAST(taxpayers AS DOUBLE) ELSE 0 END AS paid_per_taxpayer
FROM t
