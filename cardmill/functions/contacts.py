"""Strict and lenient validators for emails and phone numbers. All four return false for null."""

from pyspark.sql import Column

# Email patterns: a regular expression for strict validation and a LIKE pattern for lenient validation.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
EMAIL_LIKE_PATTERN = "%_@__%.__%"

# Minimum number of consecutive digits in a phone number.
PHONE_DIGIT_RUN = 6


def is_well_formed_email(email: Column) -> Column:
    """Check that the entire string is an ASCII address with a top-level domain of at least two letters."""
    return email.rlike(rf"\A{EMAIL_PATTERN}\z").eqNullSafe(True)


def looks_like_email(email: Column) -> Column:
    """Check that the string has no spaces and contains an `@` and a later dot, each with characters on both sides."""
    return (~email.contains(" ") & email.like(EMAIL_LIKE_PATTERN)).eqNullSafe(True)


def is_well_formed_phone(phone: Column) -> Column:
    """Check for `PHONE_DIGIT_RUN` consecutive digits, allowing only Unicode digits, whitespace and `+-()`."""
    has_valid_chars = phone.rlike(r"\A[\p{Nd}\p{IsWhite_Space}+\-()]++\z")
    return (
        has_valid_chars & phone.rlike(rf"\p{{Nd}}{{{PHONE_DIGIT_RUN}}}")
    ).eqNullSafe(True)


def looks_like_phone(phone: Column) -> Column:
    """Check for `PHONE_DIGIT_RUN` consecutive ASCII digits anywhere in the string."""
    return phone.rlike(f"[0-9]{{{PHONE_DIGIT_RUN}}}").eqNullSafe(True)
