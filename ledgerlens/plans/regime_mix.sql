-- Distinct taxpayers per regime and share of the summed counts.
WITH g AS (SELECT REGIME_NAME AS regime_name, COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers
           FROM dash_facts GROUP BY REGIME_NAME)
SELECT regime_name, CAST(taxpayers AS BIGINT) AS taxpayers,
       CASE WHEN SUM(taxpayers) OVER () <> 0
            THEN CAST(taxpayers AS DOUBLE) / CAST(SUM(taxpayers) OVER () AS DOUBLE) * 100 END AS share
FROM g
