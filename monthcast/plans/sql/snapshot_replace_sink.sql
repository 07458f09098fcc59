-- A Parquet target must end up with the same rows as a database.
-- uses: snapshot_database_publish
SELECT * FROM snapshot_database_publish
