"""Validate and parse delivered CSV files, stored as rows of `file_id`, `file_name` and `content`.

Spark's CSV source applies one encoding and one header to all the files it reads, and cannot reject an individual
file. Deliveries need all three per file, so the files are parsed with built-in string functions instead: each
file is one row, and any number of them are read in parallel without leaving the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.operators.columns import prevent_filter_pushdown, let

READABLE = "readable"
MISSING = "missing"
EMPTY = "empty"
MALFORMED = "malformed"
OPEN_QUOTE = "open quote"
SURPLUS_FIELDS = "surplus fields"
UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
BYTE_ORDER_MARK = "\ufeff"

# Field values, quoted or not, that are parsed as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Chunk size used when repartitioning a large file's records across tasks.
RECORDS_PER_CHUNK = 2000

# All quantifiers are possessive, so matching takes linear time and constant stack regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^,\r\n]*+'
_RECORD = rf"(?<![^\r\n])(?=[ \t]*+[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_TERMINATED_RECORDS = rf"\A(?:{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+[\r\n])*+"
_QUOTED_AT_FIELD_START = rf'"(?<![^,\r\n]"){_QUOTED_TEXT}"'
_QUOTED_THEN_REST = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate each file independently, adding the following columns.

    - `encoding`, `text`: UTF-8 if all the bytes are valid UTF-8, otherwise Latin-1.
    - `state`: missing, empty (no header), malformed or readable.
    - `header`, `record_count`: the header fields and the number of data records, if readable.
    - `fault`, `fault_record`: the first error and its record number (the header is 0), if malformed.
    """
    header_commas = _comma_count(F.get("_lines", 0))
    invalid_flags = F.transform(
        "_lines", lambda line: _opens_quote(line) | (_comma_count(line) > header_commas)
    )
    state = (
        F.when(F.col("content").isNull(), MISSING)
        .when(F.size("_lines") == 0, EMPTY)
        .when(F.col("_offender") > 0, MALFORMED)
        .otherwise(READABLE)
    )
    is_readable = F.col("state") == READABLE
    is_malformed = F.col("state") == MALFORMED
    fault_record = F.col("_offender") - 1
    first_invalid_line = F.get("_lines", fault_record.cast("int"))
    fault = F.when(_opens_quote(first_invalid_line), OPEN_QUOTE).otherwise(
        SURPLUS_FIELDS
    )
    result_columns = {
        "header": F.when(is_readable, first_record_fields(F.col("text"))),
        "record_count": F.when(is_readable, F.size("_lines").cast("bigint") - 1),
        "fault": F.when(is_malformed, fault),
        "fault_record": F.when(is_malformed, fault_record),
    }
    inspected = (
        with_decoded_text(files)
        .withColumn("_lines", _mask_quoted_fields(F.col("text")))
        .withColumn("_offender", F.array_position(invalid_flags, True))
        .withColumn("state", state)
        .withColumns(result_columns)
        .drop("_lines", "_offender")
    )
    return prevent_filter_pushdown(inspected, ["state", *result_columns])


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Add each file's `encoding` and decoded `text`, stripping a leading byte order mark from UTF-8 files."""
    as_utf8 = F.col("content").cast("string")
    without_bom = F.when(
        as_utf8.startswith(BYTE_ORDER_MARK), F.substr(as_utf8, F.lit(2))
    ).otherwise(as_utf8)
    text = F.when(F.col("encoding") == UTF_8, without_bom).otherwise(
        F.decode("content", LATIN_1)
    )
    encoding = F.when(F.is_valid_utf8(as_utf8), UTF_8).otherwise(LATIN_1)
    return files.withColumn("encoding", encoding).withColumn("text", text)


def split_records(df: DataFrame, *passthrough: str, spread: bool = False) -> DataFrame:
    """Explode each `text` into one row per record: `file_id`, `record_no`, `fields` and the `passthrough` columns.

    Each text is either a whole file or a part that starts at record number `first_record`. With `spread`, the
    records are repartitioned in chunks before their fields are split.
    """
    offset = (
        F.col("first_record")
        if "first_record" in df.columns
        else F.lit(0).cast("bigint")
    )
    records = F.regexp_extract_all("text", F.lit(_RECORD), 0)
    if spread:
        chunks = df.select(
            "file_id",
            *passthrough,
            F.inline(let(records, lambda matches: _chunk_records(matches, offset))),
        )
        df, offset, records = (
            chunks.repartition("file_id", "first"),
            F.col("first"),
            F.col("records"),
        )
    exploded = df.select(
        "file_id",
        offset.alias("first"),
        *passthrough,
        F.posexplode(records).alias("place", "record"),
    )
    fields = F.transform(split_fields(F.col("record")), field_value).alias("fields")
    numbered = exploded.select(
        "file_id",
        (F.col("first") + F.col("place")).alias("record_no"),
        fields,
        *passthrough,
    )
    return numbered.filter(F.col("record_no") > 0)


def complete_lines_length(text: Column) -> Column:
    """Return the length of `text` up to and including its last line break."""
    tail_lengths = (
        F.length(F.substring_index(text, line_break, -1)) for line_break in "\r\n"
    )
    return F.length(text) - F.least(*tail_lengths)


def complete_records_length(text: Column) -> Column:
    """Return the length of `text` through its last unquoted line break. It must start at a record boundary."""
    return F.length(F.regexp_extract(text, _TERMINATED_RECORDS, 0))


def commas_per_record(text: Column) -> Column:
    """Count the field delimiters in each record. Assumes that every quote in `text` is closed."""
    return F.transform(_mask_quoted_fields(text), _comma_count)


def first_record_fields(text: Column) -> Column:
    """Return the unquoted fields of the first record in `text`."""
    return split_fields(F.regexp_extract(text, _RECORD, 0))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def field_value(field: Column) -> Column:
    """Return a field's text, or null if it is empty or a null token."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def describe_file_error() -> Column:
    """Build an error message that tells the sender why an inspected file produced no records."""
    state = F.col("state")
    return (
        F.when(state == MISSING, "the file could not be fetched")
        .when(state == EMPTY, "the file has no header")
        .when(
            state == MALFORMED,
            F.format_string("%s in record %d", "fault", "fault_record"),
        )
    )


def _mask_quoted_fields(text: Column) -> Column:
    """Return one line per record, with closed quoted fields replaced by a placeholder so every comma is a delimiter.

    Lines that contain only spaces and tabs are treated as blank and dropped.
    """
    masked = F.replace(
        F.regexp_replace(text, _QUOTED_AT_FIELD_START, "q"), F.lit("\r"), F.lit("\n")
    )
    return F.filter(
        F.split(masked, "\n"),
        lambda line: (line >= "!") | (F.btrim(line, F.lit(" \t")) != ""),
    )


def _chunk_records(records: Column, offset: Column) -> Column:
    def build_chunk(start: Column) -> Column:
        return F.struct(
            (offset + start).alias("first"),
            F.slice(records, start + 1, RECORDS_PER_CHUNK).alias("records"),
        )

    return F.transform(
        F.sequence(F.lit(0), F.size(records), F.lit(RECORDS_PER_CHUNK)), build_chunk
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, _QUOTED_THEN_REST, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _comma_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))


def _opens_quote(line: Column) -> Column:
    return line.startswith('"') | line.contains(',"')
