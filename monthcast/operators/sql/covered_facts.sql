-- The dated facts of the insurance verticals.
-- uses: labelled_facts
SELECT * FROM labelled_facts WHERE contains(raw_vertical, 'Insurance') AND day_date IS NOT NULL
