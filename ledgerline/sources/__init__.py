"""Readers and writers: dump scripts, file layouts, document collections, JDBC."""
