-- Rows whose name contains 'ova' ignoring case (the default search).
SELECT line_no, JSHSHIR_ANON, FISH FROM dash_facts
WHERE FISH IS NOT NULL AND strpos(lower(FISH), 'ova') > 0
