"""Column expressions for delimited records, hourly partitions and audience tags."""
