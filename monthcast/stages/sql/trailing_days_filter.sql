SELECT fact_id, created_day, vertical, media_channel FROM revenue_facts
WHERE created_day BETWEEN DATE '2024-10-13' AND DATE '2024-11-13'
