"""Readers and writers: base tables, SQL text, CSV reports, JDBC and the alert outbox."""
