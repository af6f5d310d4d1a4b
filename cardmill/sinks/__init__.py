"""Sinks for stored tables, CSV exports, the raw archive, the audit trail and JDBC databases."""
