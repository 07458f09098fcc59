-- The snapshot history, with the table that holds each row once old, superseded snapshots are archived.
SELECT *, if(
    upload_date >= DATE '2024-10-13'
        OR upload_date IN (SELECT max(upload_date) FROM forecast_snapshots GROUP BY last_day(day_date)),
    'target', 'archive'
) AS stored_in
FROM forecast_snapshots
