-- Long ledger with the district name of each row's code.
SELECT l.*, d.name AS DISTRICT_NAME FROM ledger_rows l LEFT JOIN districts d ON d.code = l.NS11_CODE
