"""Readers: named tables, medallion layers, landing files, topics, JDBC."""
