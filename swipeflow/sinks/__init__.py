"""Writers: CSV and text lakes, keyed result logs, topics and JDBC tables."""
