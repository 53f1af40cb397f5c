"""Sinks: text and JSON files, key-value stores, document indexes, JDBC, topics, user writers."""
