"""RFC 4180 CSV support: lossless file I/O and strict parsing of individual records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tillwise.schema import Table
from tillwise.workspace import materialize, resolve_output_folder

# By default, Spark escapes quotes with a backslash, trims whitespace on write, and drops NUL
# characters next to a quote on read.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap how much a single task has to read.
_RECORDS_PER_FILE = 2_000_000

# A quoted or unquoted field. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as CSV to ``<folder>/<name>`` in overwrite mode and return the path.

    Sort order is preserved across the part files, each of which includes the header.
    """
    path = f"{folder}/{name}"
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.csv(path, mode="overwrite", lineSep="\n")
    return path


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files with the schema of ``table``. A malformed record fails the job."""
    text_columns = list(table.max_lengths)
    reader = spark.read.schema(table.struct).options(**_CSV_OPTIONS)
    df = reader.csv(path, multiLine=bool(text_columns), mode="FAILFAST")
    # Spark reads an empty field as null, but in a required column it must be an empty string.
    return df.fillna("", text_columns)


def export_report(
    report: DataFrame,
    order_by: Sequence[Column | str],
    output_dir: str | None,
    name: str,
) -> DataFrame:
    """Write ``report`` as sorted CSV to ``reports/<name>`` and return it in the same order."""
    sorted_report = materialize(report).orderBy(*order_by)
    write_csv(
        sorted_report,
        f"{resolve_output_folder(report.sparkSession, output_dir)}/reports",
        name,
    )
    return sorted_report


def split_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse each data record of ``table``'s file into a ``fields`` array of unquoted values.

    ``fields`` is null if the quoting is malformed or the field count is wrong. Spark's CSV
    reader cannot detect this, because it silently repairs stray and unclosed quotes.
    """
    text = col("record_text")
    is_table_file = col("file_name") == f"{table.name}.csv"
    is_data = ~text.isin("", ",".join(table.columns))

    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = when(text.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(text, ",")
    )
    is_well_formed = text.rlike(
        r"\A" + ",".join([_FIELD_PATTERN] * len(table.fields)) + r"\z"
    )
    return records.filter(is_table_file & is_data).withColumn(
        "fields", when(is_well_formed, fields)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
