"""Shuffles whose number of tasks follows the number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# So many rows of a few numbers take under 100 MB in a hash table or a sort.
ROWS_PER_TASK = 500_000


def repartition_for_memory(
    rows: DataFrame, keys: Sequence[str], held_rows: int
) -> DataFrame:
    """Partition `rows` by keys, none of them hot, for a step whose tasks hold `held_rows` in memory between them.

    Adaptive execution sizes tasks by compressed bytes, which lets millions of narrow rows into one, and it never
    makes more tasks than the session has shuffle partitions.
    """
    return rows.repartition(held_rows // ROWS_PER_TASK + 1, *keys)
