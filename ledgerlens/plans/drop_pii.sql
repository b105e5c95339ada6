-- Long ledger without name and address columns.
SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, MONTH, NAC, UPL FROM ledger_rows
