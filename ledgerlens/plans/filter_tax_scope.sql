-- Long-ledger rows of the sole-proprietor tax codes.
SELECT * FROM ledger_rows WHERE NA2_CODE IN (100, 46, 51, 130)
