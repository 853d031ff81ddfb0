"""Writers: medallion layers, topics, JDBC tables and keyed folder tables."""
