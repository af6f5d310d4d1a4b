"""NumPy helpers for hashing and for variable-length runs stored contiguously in a flat array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value in a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking all occurrences of duplicated values in a sorted array."""
    is_duplicate = ~first_occurrence_mask(sorted_values)
    is_duplicate[:-1] |= is_duplicate[1:]
    return is_duplicate
