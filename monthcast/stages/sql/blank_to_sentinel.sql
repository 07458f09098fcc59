-- uses: labelled_facts
SELECT fact_id, raw_channel AS media_channel, f.media_channel AS clean_channel FROM labelled_facts f
