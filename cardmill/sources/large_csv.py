"""Parse CSV files of any size in parallel from blocks of bytes, using the same rules as for small files.

Block boundaries are arbitrary, so blocks cannot be parsed independently until they are realigned twice. First, the
text after each block's last line break is carried over to the next block. After that no character, byte order mark
or escaped quote is split, and a block can only start inside or outside a quoted field. Each block is parsed from
both states, and the results, a few numbers per block, determine the correct one. Second, the text after each block's
last complete record is carried over. Only these remainders and numbers are shuffled, provided they are small enough
to broadcast back; otherwise each pass shuffles the blocks once, evenly partitioned by id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.operators.columns import prevent_filter_pushdown, let
from cardmill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from cardmill.operators.ordered import with_previous, with_running_totals
from cardmill.sources import landing
from cardmill.workspace import checkpoint

_BLOCK_KEY = ["file_id", "block_id"]
_MAX_BLOCK_ID = 2**63 - 1
# Until the encoding is known, bytes are decoded as Latin-1, which maps each byte to one character.
_LATIN1_BOM = landing.BYTE_ORDER_MARK.encode().decode("latin-1")


def inspect_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate each file formed by concatenating its blocks' `content` in `block_id` order.

    Returns two DataFrames: one row per `file_id` (of any type) with the same validation results as `inspect_files`,
    and the readable files as parts. A part is a run of complete records, with its `text` and its `first_record`
    number (the header is 0). `blocks` is evaluated several times and must be deterministic.
    """
    sentinel_blocks = checkpoint(blocks.select("file_id").distinct()).select(
        "file_id", F.lit(_MAX_BLOCK_ID), F.lit("\n")
    )
    texts = blocks.select(
        *_BLOCK_KEY, F.decode("content", landing.LATIN_1).alias("text")
    ).union(sentinel_blocks)
    line_blocks = _realign_blocks(
        prevent_filter_pushdown(
            texts.withColumn("cut", landing.complete_lines_length(F.col("text"))),
            ["cut"],
        )
    )

    parse_states = materialize_and_broadcast_if_small(
        _infer_block_parse_state(line_blocks), _key_bytes()
    )
    without_bom = line_blocks.join(parse_states, _BLOCK_KEY).withColumn(
        "text", F.substr("text", F.col("skip") + 1)
    )
    text = F.when(F.col("is_utf8"), _as_utf8(F.col("text"))).otherwise(F.col("text"))
    parts = _realign_blocks(without_bom).select(*_BLOCK_KEY, text.alias("text"))

    part_stats = with_running_totals(
        _compute_part_stats(parts),
        ["file_id"],
        ["block_id"],
        {"so_far": F.col("records")},
    )
    part_stats = part_stats.withColumn(
        "first_record", F.col("so_far") - F.col("records")
    )
    summaries = checkpoint(_summarize_files(part_stats, parse_states))
    readable = lookup_join(
        part_stats,
        summaries.filter(F.col("state") == landing.READABLE),
        "file_id",
        "left_semi",
    )
    return summaries, parts.join(
        materialize_and_broadcast_if_small(
            readable.select(*_BLOCK_KEY, "first_record"), _key_bytes()
        ),
        _BLOCK_KEY,
    )


def _realign_blocks(blocks: DataFrame) -> DataFrame:
    """Carry each block's text after `cut` over to the next block with `cut` > 0, and keep only those blocks."""
    remainders = blocks.select(
        *_BLOCK_KEY, "cut", F.substr("text", F.col("cut") + 1).alias("text")
    )
    with_reverse_key = remainders.withColumn("from_end", F.bitwise_not("block_id"))
    with_target = with_previous(
        with_reverse_key,
        ["file_id"],
        ["from_end"],
        F.when(F.col("cut") > 0, F.col("block_id")),
        "heir",
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("block_id", "text")))["text"]
    carryover = (
        with_target.dropna(subset="heir")
        .groupBy("file_id", "heir")
        .agg(F.array_join(sorted_texts, "").alias("handed"))
    )
    carryover = materialize_and_broadcast_if_small(
        carryover.withColumnRenamed("heir", "block_id"),
        _key_bytes() + F.octet_length("handed"),
    )
    target_blocks = blocks.filter(F.col("cut") > 0).join(carryover, _BLOCK_KEY, "left")
    return target_blocks.withColumn(
        "text", F.concat_ws("", "handed", F.left("text", "cut"))
    ).drop("handed", "cut")


def _infer_block_parse_state(line_blocks: DataFrame) -> DataFrame:
    """Infer each line-aligned block's parse state: `is_utf8`, the bytes to `skip`, its `cut` and `ends_inside`.

    A block either preserves the quote state (inside or outside quotes), toggles it, or resets it to a fixed value.
    Its starting state therefore follows from the most recent reset and the number of toggles since then.
    """
    text = F.col("text")
    candidate_parses = checkpoint(
        line_blocks.select(
            *_BLOCK_KEY,
            F.is_valid_utf8(_as_utf8(text)).alias("valid"),
            _last_record_end(text).alias("outside"),
            _last_record_end(text, opening='"').alias("inside"),
            F.when(
                text.startswith(_LATIN1_BOM),
                _last_record_end(F.substr(text, F.lit(len(_LATIN1_BOM) + 1))),
            ).alias("marked"),
        )
    )
    files = candidate_parses.groupBy("file_id").agg(
        F.bool_and("valid").alias("is_utf8"), F.min("block_id").alias("first")
    )
    has_bom = (
        F.col("is_utf8")
        & (F.col("block_id") == F.col("first"))
        & F.col("marked").isNotNull()
    )
    from_outside = F.col("outside.ends_inside")
    from_inside = F.col("inside.ends_inside")
    transitions = (
        lookup_join(candidate_parses, files, "file_id")
        .withColumn("skip", F.when(has_bom, len(_LATIN1_BOM)).otherwise(0))
        .withColumn(
            "outside", F.when(has_bom, F.col("marked")).otherwise(F.col("outside"))
        )
        .withColumn("flip", (from_outside & ~from_inside).cast("int"))
    )
    transitions = with_running_totals(
        transitions, ["file_id"], ["block_id"], {"flips": F.col("flip")}
    )
    reset_state = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("flips")
    )
    transitions = with_previous(
        transitions, ["file_id"], ["block_id"], reset_state, "anchor"
    )
    starts_in_quotes = (
        F.zeroifnull("anchor") + F.col("flips") - F.col("flip")
    ) % 2 == 1
    resolved_parse = F.when(starts_in_quotes, F.col("inside")).otherwise(
        F.col("outside")
    )
    return transitions.withColumn("way", resolved_parse).select(
        *_BLOCK_KEY, "is_utf8", "skip", "way.*"
    )


def _last_record_end(text: Column, opening: str = "") -> Column:
    def build_result(length: Column) -> Column:
        cut = F.greatest(length - len(opening), F.lit(0))
        return F.struct(cut.alias("cut"), (cut < F.length(text)).alias("ends_inside"))

    return let(
        landing.complete_records_length(F.concat(F.lit(opening), text)), build_result
    )


def _compute_part_stats(parts: DataFrame) -> DataFrame:
    """Compute each part's record count, its first record's fields, and the first index of each distinct comma count."""
    with_comma_counts = parts.withColumn(
        "commas", landing.commas_per_record(F.col("text"))
    )

    def find_first_occurrence(count: Column) -> Column:
        return F.struct(
            count.alias("count"), (F.array_position("commas", count) - 1).alias("place")
        )

    return with_comma_counts.select(
        *_BLOCK_KEY,
        F.size("commas").alias("records"),
        landing.first_record_fields(F.col("text")).alias("first"),
        F.transform(F.array_distinct("commas"), find_first_occurrence).alias("widths"),
    )


def _summarize_files(part_stats: DataFrame, parse_states: DataFrame) -> DataFrame:
    part_stats = part_stats.filter(F.col("records") > 0)
    headers = part_stats.filter(F.col("first_record") == 0).select(
        "file_id", F.col("first").alias("header")
    )
    excess_widths = F.filter("widths", lambda width: width["count"] >= F.size("header"))
    counts = (
        lookup_join(part_stats, headers, "file_id")
        .groupBy("file_id", "header")
        .agg(
            F.max("so_far").alias("records"),
            F.min(F.col("first_record") + F.array_min(excess_widths["place"])).alias(
                "surplus"
            ),
        )
    )
    files = parse_states.groupBy("file_id", "is_utf8").agg(
        F.max_by("ends_inside", "block_id").alias("open")
    )
    fault = F.when(F.col("surplus").isNotNull(), landing.SURPLUS_FIELDS).when(
        F.col("open"), landing.OPEN_QUOTE
    )
    is_readable = fault.isNull() & F.col("header").isNotNull()
    state = (
        F.when(is_readable, landing.READABLE)
        .when(fault.isNull(), landing.EMPTY)
        .otherwise(landing.MALFORMED)
    )
    return files.join(counts, "file_id", "left").select(
        "file_id",
        F.when(F.col("is_utf8"), landing.UTF_8)
        .otherwise(landing.LATIN_1)
        .alias("encoding"),
        state.alias("state"),
        F.when(is_readable, F.col("header")).alias("header"),
        F.when(is_readable, F.col("records") - 1).alias("record_count"),
        fault.alias("fault"),
        F.when(fault.isNotNull(), F.coalesce("surplus", "records", F.lit(0))).alias(
            "fault_record"
        ),
    )


def _as_utf8(text: Column) -> Column:
    return F.encode(text, landing.LATIN_1).cast("string")


def _key_bytes() -> Column:
    return F.octet_length(F.col("file_id").cast("string"))
