-- Months whose charges are not covered when everything paid settles the oldest charges first.
WITH ids AS (SELECT raw_id, printf('YTT_%06d', row_number() OVER (ORDER BY raw_id)) AS id
             FROM (SELECT JSHSHIR AS raw_id FROM ledger_rows UNION SELECT JSHSHIR FROM balance_rows) WHERE raw_id IS NOT NULL),
months AS (SELECT JSHSHIR, NA2_CODE, MONTH, SUM(COALESCE(NAC, 0)) AS net, SUM(COALESCE(UPL, 0)) AS paid
           FROM ledger_rows WHERE JSHSHIR IS NOT NULL AND MONTH BETWEEN 1 AND 12 GROUP BY JSHSHIR, NA2_CODE, MONTH),
credits AS (SELECT JSHSHIR, NA2_CODE, GREATEST(SUM(paid + GREATEST(-net, 0)), 0) AS credit FROM months GROUP BY JSHSHIR, NA2_CODE),
earlier AS (SELECT m.JSHSHIR, m.NA2_CODE, m.MONTH, GREATEST(m.net, 0) AS charged, c.credit,
                   (SELECT COALESCE(SUM(GREATEST(e.net, 0)), 0) FROM months e
                    WHERE e.JSHSHIR = m.JSHSHIR AND e.NA2_CODE = m.NA2_CODE AND e.MONTH < m.MONTH) AS before
            FROM months m JOIN credits c USING (JSHSHIR, NA2_CODE))
SELECT ids.id AS JSHSHIR, NA2_CODE, MONTH, CAST(charged AS DECIMAL(38,2)) AS charged,
       CAST(charged - LEAST(charged, GREATEST(credit - before, 0)) AS DECIMAL(38,2)) AS open
FROM earlier JOIN ids ON ids.raw_id = earlier.JSHSHIR
WHERE charged > LEAST(charged, GREATEST(credit - before, 0))
