"""Readers and writers for table folders, landed snapshots, zip archives, JDBC and GeoJSON."""
