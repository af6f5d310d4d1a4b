"""Fraud flags shared by the rules and warehouse profiles."""

from pyspark.sql import Column


def over_threshold(amount: Column, threshold: float) -> Column:
    """Check whether `amount` is strictly above `threshold`. Never returns null."""
    return (amount > threshold).eqNullSafe(True)


def over_limit(amount: Column, limit: Column) -> Column:
    """Check whether `amount` is strictly above `limit`. Never returns null; a zero, negative or null limit means no limit."""
    return ((limit > 0) & (amount > limit)).eqNullSafe(True)
