"""CSV exports: UTF-8 with a header, quotes escaped by doubling, microsecond timestamps and nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardmill.sinks.commits import encode_folder_name
from cardmill.sinks.tables import replace_table
from cardmill.workspace import list_folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to NUL, which would make the reader drop a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
RECORDS_PER_FILE = 2_000_000


def csv_path(destination: str, name: str) -> str:
    """Return the path of the folder containing the part files for export `name`."""
    return f"{destination}/{encode_folder_name(name)}.csv"


def write_csv(
    rows: DataFrame, destination: str, name: str, skip_empty: bool = False
) -> None:
    """Write `rows` as CSV, overwriting any existing export with the same name.

    With `skip_empty`, an empty DataFrame does not create a new export. It still overwrites an existing one,
    so stale rows are not mistaken for current data.
    """
    path = csv_path(destination, name)
    if skip_empty and not list_folder(rows.sparkSession, path) and rows.isEmpty():
        return
    options = {**_CSV_OPTIONS, "emptyValue": "", "maxRecordsPerFile": RECORDS_PER_FILE}
    rows.write.mode("overwrite").options(**options).csv(path)


def read_csv(
    spark: SparkSession, destination: str, name: str, schema: StructType
) -> DataFrame:
    """Read an export with an explicit schema. Empty strings become null; a skipped export yields no rows."""
    path = csv_path(destination, name)
    if not list_folder(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, maxColumns=len(schema) + 1
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def store_and_export(
    rows: DataFrame, destination: str, name: str, skip_empty: bool = False
) -> DataFrame:
    """Replace a stored table, export it as CSV to the same destination, and return the stored table."""
    stored_df = replace_table(rows, destination, name)
    write_csv(stored_df, destination, name, skip_empty)
    return stored_df
