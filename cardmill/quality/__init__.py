"""Data quality reports: key violations, rejected rows, unparseable values and reconciliations."""
