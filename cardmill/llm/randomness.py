"""Column expressions that test whether a string could be uniformly random over its encoding's alphabet."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.llm.expressions import array_sum
from cardmill.operators.columns import let

# The character classes of each encoding, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64url": (digits, ascii_uppercase, ascii_lowercase, "_-"),
}
# Matches numbers and single-case or capitalized words, which fit an alphabet but show no sign of being encoded.
_PLAIN_TEXT_PATTERN = r"^(?:[0-9+/_-]*+|[A-Z]?[a-z+/_-]*+|[A-Z+/_-]*+)$"


def infer_encoding(value: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the string, or null for plain text or no match."""
    encoding = F.when(value.rlike(_PLAIN_TEXT_PATTERN), None)
    for name, char_classes in ENCODINGS.items():
        encoding = encoding.when(value.rlike(f"^[{''.join(char_classes)}]++$"), name)
    return encoding


def randomness_p_value(value: Column, encoding: Column) -> Column:
    """Return the p-value for the null hypothesis that the string is uniformly random, given its length and encoding.

    Applies chi-squared uniformity tests over symbols and over character classes, a runs test around the alphabet
    midpoint, and a serial correlation test. They are combined with Simes' method, which tolerates their dependence.
    """
    classes_by_encoding = F.create_map(
        *(
            F.lit(item)
            for name, char_classes in ENCODINGS.items()
            for item in (name, list(char_classes))
        )
    )

    def compute_simes_p_value(char_classes: Column) -> Column:
        p_values = let(
            F.array_join(char_classes, ""),
            lambda alphabet: _run_randomness_tests(value, char_classes, alphabet),
        )
        return F.array_min(
            F.transform(F.array_sort(p_values), lambda p, rank: p * 4 / (rank + 1))
        )

    return let(classes_by_encoding[encoding], compute_simes_p_value)


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to within 0.3% (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / F.sqrt(2 * F.pi())
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)


def _run_randomness_tests(
    value: Column, char_classes: Column, alphabet: Column
) -> Column:
    alphabet_size = F.length(alphabet)
    centered_ranks = F.transform(
        F.split(value, ""),
        lambda symbol: F.instr(alphabet, symbol) - (alphabet_size + 1) / 2,
    )
    uniformity_p_values = [
        _uniformity_p_value(value, bins, alphabet_size)
        for bins in (F.split(alphabet, ""), char_classes)
    ]
    return F.concat(
        F.array(*uniformity_p_values),
        let(centered_ranks, lambda ranks: _order_p_values(ranks, alphabet_size)),
    )


def _uniformity_p_value(value: Column, bins: Column, alphabet_size: Column) -> Column:
    """Return Pearson's chi-squared p-value for character counts per bin, using the Wilson-Hilferty approximation."""

    def chi_squared_term(bin_chars: Column) -> Column:
        expected = F.octet_length(value) / alphabet_size * F.length(bin_chars)
        other_chars = F.call_function("translate", value, bin_chars, F.lit(""))
        return (
            F.pow(F.octet_length(value) - F.octet_length(other_chars) - expected, 2)
            / expected
        )

    dof = F.size(bins) - 1
    variance = 2 / (9 * dof)
    return normal_tail(
        (F.cbrt(array_sum(F.transform(bins, chi_squared_term)) / dof) - 1 + variance)
        / F.sqrt(variance)
    )


def _order_p_values(ranks: Column, alphabet_size: Column) -> Column:
    """Return two-sided p-values for the runs and serial correlation tests, given zero-centered symbol ranks."""
    n_pairs = F.size(ranks) - 1
    products = F.zip_with(
        F.slice(ranks, 1, n_pairs),
        F.slice(ranks, 2, n_pairs),
        lambda left, right: left * right,
    )
    runs_z = (
        2 * F.size(F.filter(products, lambda product: product < 0)) - n_pairs
    ) / F.sqrt(n_pairs)
    serial_z = (
        array_sum(products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / F.sqrt(n_pairs)
    )
    return F.array(
        *(F.least(2 * normal_tail(F.abs(z)), F.lit(1.0)) for z in (runs_z, serial_z))
    )
