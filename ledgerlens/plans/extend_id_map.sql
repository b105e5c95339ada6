-- Ledger map extended with the balance ids, numbered after it (same as first-seen over both).
WITH lpos AS (SELECT CASE WHEN x.JSHSHIR IS NULL OR isnan(x.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(x.JSHSHIR) AS BIGINT) AS VARCHAR) END AS raw_id, 0 AS part, x.source_file, x.source_row
             FROM nac_upl_wide x WHERE x.Boshqarma = 26),
bpos AS (SELECT CASE WHEN y.JSHSHIR IS NULL OR isnan(y.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(y.JSHSHIR) AS BIGINT) AS VARCHAR) END AS raw_id, 1 AS part, y.source_file, y.source_row
             FROM pochta_balances y WHERE y.Boshqarma_kodi = 26),
pos AS (SELECT * FROM lpos UNION ALL SELECT * FROM bpos),
f AS (SELECT * FROM pos WHERE raw_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY part, source_file, source_row) = 1),
m AS (SELECT raw_id, CAST(row_number() OVER (ORDER BY part, source_file, source_row) AS BIGINT) AS seq FROM f)
SELECT raw_id, seq, printf('YTT_%06d', seq) AS taxpayer_id FROM m
