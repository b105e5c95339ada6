-- Default search (name contains 'ova'): first hundred taxpayers with profile and paid total.
WITH m AS (SELECT * FROM dash_facts WHERE FISH IS NOT NULL AND strpos(lower(FISH), 'ova') > 0),
f AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY JSHSHIR_ANON ORDER BY line_no) = 1),
p AS (SELECT JSHSHIR_ANON, CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid FROM m GROUP BY JSHSHIR_ANON),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY f.line_no) AS INTEGER) AS position, f.JSHSHIR_ANON, f.FISH,
         f.DISTRICT_NAME, f.SECTOR_NAME, f.REGIME_NAME, f.TAX_CODE, f.DEBT_STATUS,
         CASE WHEN f.DEBT_STATUS = 'Yo''q' THEN 'success' WHEN f.DEBT_STATUS = 'Kichik (<10%)' THEN 'info'
              ELSE 'warning' END AS debt_class,
         p.paid, COUNT(*) OVER () AS total
  FROM f JOIN p USING (JSHSHIR_ANON))
SELECT * FROM r WHERE position <= 100 ORDER BY position
