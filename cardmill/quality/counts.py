"""Data quality metrics that measure the effect of cleaning on the extracts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning import rules
from cardmill.cleaning.rules import RULES
from cardmill.functions.readings import instant, lenient_integer, money, number
from cardmill.functions.text import named, strip
from cardmill.operators.columns import all_of, explode_records, union_all
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.sources.tables import get_position_columns

# Maps each parser used by the cleaners to its type label in reports and its equivalent without a default value.
_PARSER_TYPES = {
    lenient_integer: ("integer", lenient_integer),
    number: ("number", number),
    money: ("number", number),
    instant: ("time", instant),
}


def quality_counts(
    extracts: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count valid contacts and flagged transactions immediately before deduplication."""

    def count_flags(table_name: str, df: DataFrame, flags: Iterable[str]) -> DataFrame:
        counts = (
            {
                "table_name": table_name,
                "metric": flag,
                "true_rows": F.count_if(flag),
                "total_rows": F.count("*"),
            }
            for flag in flags
        )
        return df.select(explode_records(counts))

    users_df = rules.with_contact_flags(RULES["users"].complete(extracts["users"]))
    transactions_df = RULES["transactions"].complete(extracts["transactions"])
    with_flags_df = rules.with_fraud_flags(
        transactions_df, rules.clean_cards(extracts["cards"]), policy
    )
    contact_counts_df = count_flags("users", users_df, rules.CONTACT_FLAGS)
    return contact_counts_df.unionByName(
        count_flags("transactions", with_flags_df, rules.FRAUD_FLAGS)
    )


def stage_counts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each extract's row and column counts after each cleaning stage of the rules profile."""
    return union_all(
        _count_rows_by_stage(name, extract_df) for name, extract_df in extracts.items()
    )


def _count_rows_by_stage(table_name: str, extract_df: DataFrame) -> DataFrame:
    """Count all four stages in one scan by aggregating on each deduplication key in turn, carrying the counts forward."""
    table_rules = RULES[table_name]
    position_columns = get_position_columns(extract_df)
    dedup_keys = [key for key in table_rules.keys if key in extract_df.columns]
    is_complete = all_of(
        F.col(name).isNotNull()
        for name in table_rules.required
        if name in extract_df.columns
    )
    counts_df = table_rules.typed(extract_df).select(
        *dedup_keys,
        F.struct(*position_columns).alias("first"),
        F.lit(1).alias("decoded"),
        is_complete.cast("int").alias("required"),
    )
    count_columns = ["decoded", "required"]
    for index, key in enumerate(dedup_keys):
        is_retained = F.col(count_columns[-1]) > 0
        retained_position = F.when(is_retained, F.col("first"))
        counts_df = counts_df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max(is_retained.cast("int")).alias(f"unique_{key}"),
            F.min(retained_position).alias("first"),
            *(
                F.min_by(remaining_key, retained_position).alias(remaining_key)
                for remaining_key in dedup_keys[index + 1 :]
            ),
        )
        count_columns.append(f"unique_{key}")
    totals = {name: F.zeroifnull(F.sum(name)) for name in count_columns}
    if dedup_keys == ["id"]:
        totals["unique_id"] = F.when(F.count("id") > 0, totals["unique_id"]).otherwise(
            totals["required"]
        )
    data_column_count = len(extract_df.columns) - len(position_columns)
    stages = {
        "decoded": (totals["decoded"], data_column_count),
        "required": (totals["required"], data_column_count),
        "unique_id": (totals.get("unique_id", totals["required"]), data_column_count),
        "cleaned": (
            totals[count_columns[-1]],
            data_column_count
            + len(rules.added_columns(table_name, extract_df.columns)),
        ),
    }
    report_rows = (
        {
            "table_name": table_name,
            "stage": stage,
            "row_count": row_count,
            "column_count": column_count,
        }
        for stage, (row_count, column_count) in stages.items()
    )
    return counts_df.select(explode_records(report_rows))


def unreadable_value_counts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values in each typed column that are null, blank, parseable or silently discarded by lenient casts."""
    return union_all(
        _count_parse_outcomes(name, extract_df) for name, extract_df in extracts.items()
    )


def _count_parse_outcomes(table_name: str, extract_df: DataFrame) -> DataFrame:
    report_rows = []
    for column, parser in RULES[table_name].readings.items():
        if column not in extract_df.columns or parser not in _PARSER_TYPES:
            continue
        type_label, parse_or_null = _PARSER_TYPES[parser]
        raw_value = named(column)
        blank_count = F.count_if(strip(raw_value) == "")
        parsed_count = F.count(parse_or_null(raw_value))
        report_rows.append(
            {
                "table_name": table_name,
                "column_name": column,
                "reading": type_label,
                "null_rows": F.count("*") - F.count(raw_value),
                "blank_rows": blank_count,
                "readable_rows": parsed_count,
                "unreadable_rows": F.count(raw_value) - blank_count - parsed_count,
            }
        )
    return extract_df.select(explode_records(report_rows))
