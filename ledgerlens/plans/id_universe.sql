-- Distinct non-null raw ids of both long extracts.
SELECT JSHSHIR AS raw_id FROM ledger_rows WHERE JSHSHIR IS NOT NULL
UNION
SELECT JSHSHIR FROM balance_rows WHERE JSHSHIR IS NOT NULL
