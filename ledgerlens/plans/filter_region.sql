-- Balance workbook lines of region 26.
SELECT * FROM pochta_balances WHERE Boshqarma_kodi = 26
