"""Recover timestamps that the cleaners drop because they are not in ISO format."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.times import DATE_FORMATS, parse_timestamps_by_format
from cardmill.sources.tables import get_position_columns


def parse_declared_times(
    df: DataFrame, column_name: str, date_formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Return each row's position, first matching format (`layout`, or `none`) and `parsed_at` timestamp.

    Formats are declared rather than inferred because dates such as `03/04/2024` are ambiguous.
    """
    position_cols = get_position_columns(df)
    parsed_cols = parse_timestamps_by_format(F.col(column_name), date_formats)
    parsed_df = df.select(
        *position_cols, *(expr.alias(name) for name, expr in parsed_cols.items())
    )
    matched_format = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in parsed_cols), F.lit("none")
    )
    return parsed_df.select(
        *position_cols,
        matched_format.alias("layout"),
        F.coalesce(*parsed_cols).alias("parsed_at")
    )
