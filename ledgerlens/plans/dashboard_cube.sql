-- Headline figures of every filter choice; a null filter is open.
WITH f AS (SELECT *, SECTOR_NAME AS own_sector FROM dash_facts),
t AS (
  SELECT DISTRICT_NAME AS district, MONTH AS month, SECTOR_NAME AS sector, REGIME_NAME AS regime,
         GROUPING(DISTRICT_NAME) AS gd, GROUPING(MONTH) AS gm, GROUPING(SECTOR_NAME) AS gs, GROUPING(REGIME_NAME) AS gr,
         CAST(SUM(COALESCE(NAC, 0)) AS DECIMAL(38,2)) AS accrued,
         CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid,
         COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers,
         COUNT(DISTINCT own_sector) AS sectors
  FROM f GROUP BY CUBE (DISTRICT_NAME, MONTH, SECTOR_NAME, REGIME_NAME))
SELECT district, month, sector, regime, accrued, paid,
       CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate,
       taxpayers, sectors,
       CAST(accrued - paid AS DECIMAL(38,2)) AS gap,
       CASE WHEN accrued > 0 THEN CAST(accrued - paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS gap_pct,
       CASE WHEN taxpayers > 0 THEN CAST(paid AS DOUBLE) / CAST(taxpayers AS DOUBLE) ELSE 0 END AS paid_per_taxpayer
FROM t
WHERE (gd = 1 OR district <> '') AND (gm = 1 OR month BETWEEN 1 AND 12) AND (gs = 1 OR sector <> '') AND (gr = 1 OR regime <> '')
