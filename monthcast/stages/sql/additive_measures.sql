-- uses: labelled_facts
SELECT fact_id, COLUMNS('_(cost|revenue)$') FROM labelled_facts
