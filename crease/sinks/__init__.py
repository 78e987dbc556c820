"""Writers: partitioned files, topics, JDBC tables and key-value stores."""
