"""Storage layer: versioned Parquet tables, snapshot backups and table maintenance."""
