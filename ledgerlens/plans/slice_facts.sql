-- The unfiltered slice is the whole fact table.
SELECT * FROM dash_facts
