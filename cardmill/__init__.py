"""Cardmill: ingest, clean, validate and analyse card-banking extracts on Spark."""

__version__ = "0.1.0"
