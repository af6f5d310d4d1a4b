"""Views, derived tables and reports over cleaned data."""
