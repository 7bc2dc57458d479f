SELECT * FROM kept_records
