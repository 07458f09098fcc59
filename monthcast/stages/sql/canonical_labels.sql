-- uses: labelled_facts
SELECT fact_id, raw_vertical AS vertical, if(raw_vertical <> '', f.vertical, raw_vertical) AS clean_vertical
FROM labelled_facts f
