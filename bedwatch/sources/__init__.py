"""Readers and writers: stored tables, raw feeds, CSV drop files, JDBC tables and the warehouse."""
