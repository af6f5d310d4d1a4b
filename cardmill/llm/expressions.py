"""Column expressions with no built-in Spark equivalent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but is safe only for ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def cumulative_sums(values: Column) -> Column:
    """Return the prefix sums of a non-empty array in O(n log n), doubling the offset on each pass."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - offset), F.lit(0)),
        )

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))))
    return F.aggregate(
        F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        add_shifted,
    )
