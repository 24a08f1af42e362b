"""Serialize tables to MySQL scripts of multi-row INSERT statements and parse them back to rows."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType

from tillwise.functions.validity import try_cast_field
from tillwise.operators.joins import union_by_name
from tillwise.operators.ordering import (
    forward_fill,
    number_in_batches,
    number_presorted_rows,
)
from tillwise.schema import SHOP_TABLES, Field, Table
from tillwise.session import run_concurrently, create_local_dataframe
from tillwise.sources.tables import Shop
from tillwise.workspace import materialize, pin_plan

BATCH_SIZE = 500

_INSERT_PREFIX = "INSERT INTO "
_INSERT_DELIMITER = f"\n{_INSERT_PREFIX}"
# Splitting on the delimiter strips the INSERT prefix from all but a file's first fragment.
_FRAGMENT_START_PATTERN = rf"\A(?:{_INSERT_PREFIX})?"
_STRING_BODY_PATTERN = "(?:[^']++|'')*+"
# A single-quoted string, or an unquoted word or number.
_LITERAL_PATTERN = rf"(?:'{_STRING_BODY_PATTERN}'|[^\s,'();]++)"


class InsertBatches(NamedTuple):
    """Ordered INSERT ``statements`` (1-based batch_no, row_count, statement_text) and totals."""

    statements: DataFrame
    row_count: int
    statement_count: int


def to_sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a SQL literal, quoting all but numbers and NULL and doubling ``'`` and ``\\``."""
    text = value.cast("string")
    if not isinstance(data_type, NumericType):
        for char in "\\'":
            text = replace(text, lit(char), lit(char * 2))
        text = concat(lit("'"), text, lit("'"))
    return coalesce(text, lit("NULL"))


def render_inserts(
    df: DataFrame, table: Table, batch_size: int = BATCH_SIZE
) -> InsertBatches:
    """Render one INSERT per ``batch_size`` rows in key order; the last batch may be smaller."""
    literals = [
        to_sql_literal(col(field.name), field.data_type) for field in table.fields
    ]
    numbered_df, row_count = number_in_batches(
        df.select(*table.columns), table.key, batch_size
    )
    batched_df = numbered_df.withColumn(
        "batch_no", floor(col("position") / batch_size) + 1
    )
    row_struct = struct("position", concat_ws(", ", *literals).alias("text"))
    body = array_join(sort_array(collect_list(row_struct))["text"], "),\n    (")
    header = f"{_INSERT_PREFIX}{table.name} ({', '.join(table.columns)}) VALUES\n    ("
    # Including "share" in the grouping key keeps statements in order without shuffling their text.
    statements_df = (
        batched_df.groupBy("share", "batch_no")
        .agg(
            count("*").cast("int").alias("row_count"),
            concat(lit(header), body, lit(");")).alias("statement_text"),
        )
        .drop("share")
        .sortWithinPartitions("batch_no")
    )
    return InsertBatches(statements_df, row_count, -(-row_count // batch_size))


def write_reload_script(
    shop: Shop,
    folder: str,
    database: str = "shop",
    batch_size: int = BATCH_SIZE,
    *,
    tally: Observation | None = None,
) -> DataFrame:
    """Write ``<folder>/reload_script``, which empties ``database`` and inserts ``shop``.

    The part files, taken in the order of their names, are the script. Returns its statements:
    statement_no from 1, table_name (null unless it is an INSERT), row_count and statement_text.
    Reading them reuses the shuffle that the script came from. To learn only how many INSERTs were
    written, pass a ``tally``, which gets their number under each table's name.
    """
    spark = shop.orders.sparkSession
    inserts = run_concurrently(
        spark,
        lambda table: render_inserts(shop[table.name], table, batch_size),
        SHOP_TABLES,
    )
    sections = dict(zip((table.name for table in SHOP_TABLES), inserts, strict=True))
    preamble = [
        f"USE {database};",
        "SET FOREIGN_KEY_CHECKS = 0;",
        *(f"TRUNCATE TABLE {name};" for name in reversed(sections)),
        "SET FOREIGN_KEY_CHECKS = 1;",
    ]

    def create_static_part(lines: Iterable[tuple[int | None, str]]) -> DataFrame:
        return create_local_dataframe(
            spark, lines, "statement_no bigint, statement_text string"
        ).coalesce(1)

    row_summary = ", ".join(
        f"{section.row_count} {name}" for name, section in sections.items()
    )
    parts = [
        create_static_part([(None, f"-- Rows: {row_summary}"), *enumerate(preamble, 1)])
    ]
    offset = len(preamble)
    for name, section in sections.items():
        parts.append(
            create_static_part([(None, f"-- {name}: {section.row_count} rows")])
        )
        metadata_cols = {
            "statement_no": col("batch_no") + offset,
            "table_name": lit(name),
        }
        parts.append(section.statements.withColumns(metadata_cols))
        offset += section.statement_count

    script_df = pin_plan(union_by_name(parts).fillna({"row_count": 0}))
    insert_counts = (
        count_if(col("table_name") == name).alias(name) for name in sections
    )
    observed_df = script_df.observe(tally, *insert_counts) if tally else script_df
    observed_df.select("statement_text").write.mode("overwrite").text(
        f"{folder}/reload_script"
    )
    statements_df = script_df.filter(isnotnull("statement_no"))
    return statements_df.select(
        "statement_no", "table_name", "row_count", "statement_text"
    )


def read_inserts(spark: SparkSession, path: str) -> DataFrame:
    """Read INSERTs from a script or a folder of part files as statement_no, statement_text.

    Spark's text reader splits the script in parallel at each line that starts an INSERT. Unlike
    tracking quotes, this recovers after a malformed statement. Fragments that were split inside
    a string literal are merged again. Statement numbers are increasing but not consecutive.

    The text is not shuffled or materialized, so the files must exist while the result is in use.
    """
    raw_df = spark.read.text(path, lineSep=_INSERT_DELIMITER).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
        "value",
    )
    numbered_df = number_presorted_rows(
        pin_plan(raw_df), raw_df.columns[:2], "place_in_block", "statement_no"
    ).rows
    fragments_df = numbered_df.select("statement_no", "value")
    inserts_df = _merge_split_statements(fragments_df).filter(
        col("value").rlike(rf"{_FRAGMENT_START_PATTERN}\w+\s*(?:\(|VALUES)")
    )
    return inserts_df.select(
        "statement_no", _extract_insert(col("value")).alias("statement_text")
    )


def parse_insert_rows(statements_df: DataFrame, table: Table) -> DataFrame:
    """Parse the INSERTs for ``table`` into typed rows with statement_no and tuple_no.

    Values that are NULL or invalid for their column become null. A truncated or otherwise
    malformed statement yields a single row with null values and a null tuple_no.
    """
    row_pattern, statement_pattern = _build_insert_patterns(table)
    body = regexp_extract("statement_text", statement_pattern, 1)
    exploded_tuples = posexplode_outer(regexp_extract_all(body, lit(row_pattern), 0))
    values = [
        _parse_literal(col("literals")[i], field).alias(field.name)
        for i, field in enumerate(table.fields)
    ]
    return (
        statements_df.filter(
            col("statement_text").rlike(rf"\A{_INSERT_PREFIX}{table.name}\b")
        )
        .select("statement_no", exploded_tuples.alias("tuple_no", "tuple"))
        .withColumn("literals", regexp_extract_all("tuple", lit(_LITERAL_PATTERN), 0))
        .select("statement_no", "tuple_no", *values)
    )


def _build_insert_patterns(table: Table) -> tuple[str, str]:
    """Build regexes for a row tuple of ``table`` and for a full INSERT, capturing its tuples."""
    comma = r"\s*+,\s*+"
    row = rf"\(\s*+{comma.join([_LITERAL_PATTERN] * len(table.fields))}\s*+\)"
    header = rf"{_INSERT_PREFIX}{table.name}\s*+\(\s*+{comma.join(table.columns)}\s*+\)\s*+VALUES"
    return row, rf"\A{header}\s*+({row}(?:{comma}{row})*+)\s*+;\s*+\z"


def _extract_insert(fragment: Column) -> Column:
    """Extract a fragment's leading INSERT, dropping any trailing comments or statements."""
    body = regexp_extract(
        fragment, rf"{_FRAGMENT_START_PATTERN}((?:[^';]++|'[^']*+'?)*+;?)", 1
    )
    return concat(lit(_INSERT_PREFIX), body)


def _merge_split_statements(fragments_df: DataFrame) -> DataFrame:
    """Merge consecutive fragments that together form one well-formed INSERT.

    The first fragment ends in an unterminated string literal. Each later fragment is parsed as
    if it starts inside a literal, and either ends inside one too or terminates the statement.
    """
    separator = r"\s*+(?:,|\)\s*+,\s*+\()\s*+"
    unterminated_values = rf"(?:{_LITERAL_PATTERN}{separator})*+'{_STRING_BODY_PATTERN}"
    statement_no = col("statement_no")
    value = col("value")
    is_start = value.rlike(
        rf"{_FRAGMENT_START_PATTERN}\w+\s*+\([^')]*+\)\s*+VALUES\s*+\(\s*+{unterminated_values}\z"
    )
    if fragments_df.filter(is_start).isEmpty():
        return fragments_df
    is_middle = value.rlike(
        rf"\A{_STRING_BODY_PATTERN}(?:'{separator}{unterminated_values})?\z"
    )
    is_end = value.rlike(
        rf"\A{_STRING_BODY_PATTERN}'(?:{separator}{_LITERAL_PATTERN})*+\s*+\)\s*+;"
    )
    flagged_df = fragments_df.withColumns(
        {"opens": is_start, "goes_on": is_middle, "closes": is_end}
    )
    candidates_df = materialize(flagged_df.filter("opens OR goes_on OR closes"))

    # A start marker sorts just after its own fragment, so the forward fill assigns each fragment
    # the nearest start strictly before it.
    starts_df = candidates_df.filter("opens").withColumns(
        {"first": statement_no, "closes": lit(False)}
    )
    combined_df = union_by_name([candidates_df.filter("goes_on OR closes"), starts_df])
    filled_df = forward_fill(combined_df, ["statement_no", "first"], "first")
    ends_df = (
        filled_df.filter("closes")
        .groupBy("first")
        .agg(F.min(statement_no).alias("last"))
    )
    sorted_fragments = sort_array(collect_list(struct(statement_no, value)))["value"]
    valid_insert_pattern = "|".join(
        _build_insert_patterns(table)[1] for table in SHOP_TABLES
    )
    merged_df = materialize(
        filled_df.join(ends_df, "first")
        .filter(statement_no <= col("last"))
        .groupBy("first", "last")
        .agg(
            count("*").alias("pieces"),
            array_join(sorted_fragments, _INSERT_DELIMITER).alias("value"),
        )
        .filter(col("pieces") == col("last") - col("first") + 1)
        .filter(_extract_insert(value).rlike(valid_insert_pattern))
    )
    consumed_df = merged_df.select(
        explode(sequence("first", "last")).alias("statement_no")
    )
    return fragments_df.join(consumed_df, "statement_no", "left_anti").union(
        merged_df.select("first", "value")
    )


def _parse_literal(literal: Column, field: Field) -> Column:
    if isinstance(field.data_type, NumericType):
        return try_cast_field(literal, field)
    text = literal.substr(lit(2), length(literal) - 2)
    for char in "\\'":
        text = replace(text, lit(char * 2), lit(char))
    return when(literal.startswith("'"), try_cast_field(text, field))
