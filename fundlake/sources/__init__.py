"""Readers and writers: tables, landing folders, catalog, JDBC and CSV."""
