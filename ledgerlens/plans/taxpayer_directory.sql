-- One row per taxpayer: main district, latest register entry, debt status and amount paid.
WITH seen AS (SELECT JSHSHIR AS raw_id, NS11_CODE FROM ledger_rows UNION ALL SELECT JSHSHIR, NS11_CODE FROM balance_rows),
ids AS (SELECT raw_id, printf('YTT_%06d', row_number() OVER (ORDER BY raw_id)) AS id
        FROM (SELECT DISTINCT raw_id FROM seen WHERE raw_id IS NOT NULL)),
counts AS (SELECT raw_id, NS11_CODE, COUNT(*) AS n FROM seen WHERE NS11_CODE IS NOT NULL GROUP BY raw_id, NS11_CODE),
places AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY n DESC, NS11_CODE) = 1),
sums AS (SELECT JSHSHIR AS raw_id, SUM(COALESCE(NAC, 0)) AS accrued, SUM(COALESCE(UPL, 0)) AS paid FROM ledger_rows GROUP BY JSHSHIR),
debts AS (SELECT JSHSHIR AS raw_id, SUM(COALESCE(QARZ_SALDO, 0)) AS debt FROM balance_rows GROUP BY JSHSHIR),
latest AS (SELECT * FROM taxpayer_register QUALIFY row_number() OVER (PARTITION BY JSHSHIR ORDER BY entry_no DESC) = 1)
SELECT ids.id AS JSHSHIR, d.name AS DISTRICT_NAME, s.name AS SECTOR_NAME, r.name AS REGIME_NAME, latest.YTT_AGE AS YTT_AGE,
       CASE WHEN COALESCE(debt, 0) <= 0 THEN 'Yo''q'
            WHEN COALESCE(accrued, 0) <= 0 OR debt * 10 > accrued * 3 THEN 'Yuqori (>30%)'
            WHEN debt * 10 >= accrued THEN 'O''rta (10-30%)' ELSE 'Kichik (<10%)' END AS DEBT_STATUS,
       CAST(COALESCE(paid, 0) AS DECIMAL(38,2)) AS paid
FROM ids LEFT JOIN places USING (raw_id) LEFT JOIN sums USING (raw_id) LEFT JOIN debts USING (raw_id)
LEFT JOIN latest ON latest.JSHSHIR = ids.raw_id LEFT JOIN districts d ON d.code = places.NS11_CODE
LEFT JOIN sectors s ON s.id = latest.SECTOR_ID LEFT JOIN regimes r ON r.id = latest.REGIME_ID
