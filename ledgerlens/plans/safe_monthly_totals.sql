-- Monthly totals of the all-individuals scope per district and tax with at least five taxpayers.
SELECT NS11_CODE, any_value(d.name) AS DISTRICT_NAME, NA2_CODE, any_value(t.name) AS TAX_NAME, MONTH,
       COUNT(DISTINCT JSHSHIR) AS taxpayers, SUM(COALESCE(NAC, 0)) AS accrued, SUM(COALESCE(UPL, 0)) AS paid
FROM ledger_rows l LEFT JOIN districts d ON d.code = NS11_CODE LEFT JOIN tax_codes t ON t.code = NA2_CODE
WHERE NA2_CODE IN (1, 32, 38, 46, 47, 51, 99, 100, 130, 134, 172, 181, 182, 186, 199)
  AND NS11_CODE IS NOT NULL AND MONTH IS NOT NULL
GROUP BY NS11_CODE, NA2_CODE, MONTH HAVING COUNT(DISTINCT JSHSHIR) >= 5
