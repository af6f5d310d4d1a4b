"""Maintain a current-state card table from a stream of card versions."""

from pyspark.sql import DataFrame

from cardmill.cleaning.warehouse import CARDS
from cardmill.sinks.tables import BATCH_COLUMN, UpsertTable
from cardmill.streaming.base import StreamJob
from cardmill.streaming.state import latest_versions


class CardUpsert(StreamJob):
    """Upsert each card's latest version by position, regardless of arrival order."""

    name = "current_cards"

    def __init__(self, staged: DataFrame, destination: str):
        super().__init__(
            latest_versions(CARDS.candidates(staged), CARDS.key), destination
        )
        self.table = UpsertTable(self.spark, destination, self.name, [CARDS.key])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop(BATCH_COLUMN)
