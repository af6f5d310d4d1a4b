"""Stateful operators for extract streams. Both use built-in aggregations, partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.text import named
from cardmill.operators.columns import sort_key
from cardmill.sources.tables import get_position_columns
from cardmill.streaming.base import StreamJob


class DeduplicatingStreamJob(StreamJob):
    """A streaming job that receives only the first row per non-null key, with `columns`, in the batch where it arrives.

    The state stores only each key's minimum position, not rows. Each micro-batch contains its input rows plus the
    minimum positions of their keys, and only rows at those positions are kept. `dropDuplicates` would pick an arbitrary
    row per key within a batch. A first row that fails `keep` is dropped, but still suppresses later duplicates.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        destination: str,
        keep: Column | None = None,
    ):
        with_position = stream.withColumn(
            "_position", sort_key(get_position_columns(stream))
        )
        min_positions = with_position.groupBy(*keys).agg(
            F.min("_position").alias("_lowest")
        )
        rows = (with_position if keep is None else with_position.filter(keep)).select(
            *keys, *map(named, columns), "_position"
        )
        super().__init__(
            rows.unionByName(min_positions, allowMissingColumns=True), destination
        )
        self.keys = list(keys)

    def select(self, changes: DataFrame) -> DataFrame:
        min_positions = changes.select(*self.keys, F.col("_lowest").alias("_position"))
        return changes.join(min_positions, [*self.keys, "_position"], "left_semi").drop(
            "_position", "_lowest"
        )


def latest_versions(stream: DataFrame, key: str) -> DataFrame:
    """Emit each key's latest row by position and its `versions` count whenever either changes."""
    position_columns = get_position_columns(stream)
    payload = F.struct(
        *(name for name in stream.columns if name not in (key, *position_columns))
    )
    state = stream.groupBy(key).agg(
        F.max_by(payload, sort_key(position_columns)).alias("last"),
        F.count("*").alias("versions"),
    )
    return state.select(key, "last.*", "versions")
