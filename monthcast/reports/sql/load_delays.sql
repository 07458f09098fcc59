-- The hours from the end of a fact's day to its arrival, sorted, per channel and weekday.
-- uses: labelled_facts
SELECT media_channel, (isodow(day_date) - 1)::INT AS dow,
    list_sort(list((epoch_us(loaded_at) - epoch_us((day_date + 1)::TIMESTAMP)) / 3.6e9)) AS ordered
FROM labelled_facts WHERE day_date IS NOT NULL GROUP BY ALL
