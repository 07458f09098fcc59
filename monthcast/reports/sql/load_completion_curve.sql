-- Rows and revenue per channel and lag, with their running shares.
-- uses: labelled_facts
WITH lags AS (
    SELECT media_channel, least(greatest(loaded_at::DATE - day_date, 0), 33) AS lag_days,
        count(*) AS n, sum(revenue) AS amount
    FROM labelled_facts WHERE day_date < DATE '2024-10-13' GROUP BY ALL
), grid AS (SELECT media_channel, unnest(range(34))::INT AS lag_days FROM (SELECT DISTINCT media_channel FROM lags))
SELECT media_channel, lag_days, coalesce(n, 0) AS n_rows, coalesce(amount, 0)::DECIMAL(28, 2) AS revenue,
    sum(n_rows) OVER so_far / sum(n_rows) OVER channel AS row_share,
    if(sum(revenue) OVER channel > 0, sum(revenue) OVER so_far / sum(revenue) OVER channel, NULL) AS revenue_share
FROM grid LEFT JOIN lags USING (media_channel, lag_days)
WINDOW channel AS (PARTITION BY media_channel), so_far AS (PARTITION BY media_channel ORDER BY lag_days)
