-- Every format gives back exactly the stored rows.
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS storage_format, * FROM loaded_rows
