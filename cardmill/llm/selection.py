"""Filter documents by id without shuffling their text, provided the id list is small enough to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.joins import materialize_and_broadcast_if_small


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into (matched, unmatched) rows using a null-safe join with `ids` on `doc_id`."""
    distinct_ids = materialize_and_broadcast_if_small(
        ids.select(F.col("doc_id").alias("listed_id")).distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(distinct_ids["listed_id"])
    return docs.join(distinct_ids, join_condition, "left_semi"), docs.join(
        distinct_ids, join_condition, "left_anti"
    )
