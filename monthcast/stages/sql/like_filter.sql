SELECT fact_id, created_day, vertical, media_channel FROM revenue_facts WHERE contains(vertical, 'Insurance')
