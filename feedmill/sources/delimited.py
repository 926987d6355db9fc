"""Read and write CSV and TSV files.

A field that starts with a double quote extends to its closing quote, and may contain separators,
line breaks and doubled quotes. Any other quote is a literal character, as is a backslash, and
whitespace is not trimmed. Records end in LF or CR LF.

Loads operate on *records*: rows of ``path``, ``record_no`` (0 is the header) and ``record``. They
come from an archive table or from ``read_records``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.functions.markup import extract_all_matches, replace_literal
from feedmill.operators.ordering import SLICE_COLUMN
from feedmill.schemas import Columns, to_ddl
from feedmill.sources import files
from feedmill.sources.scratch import staged

COMMA, TAB = ",", "\t"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ALL_CSV_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

# Matches from an opening quote to the closing one. A doubled quote closes and immediately reopens.
_QUOTED_PATTERN = r'(?:"[^"]*+")'

# Whether a range of lines ends inside a quoted field, given that it starts outside or inside one.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def split_raw_fields(record: Column, separator: str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    field_pattern = f"{separator}({_QUOTED_PATTERN}*+[^{separator}]*+)"
    return extract_all_matches(F.concat(F.lit(separator), record), field_pattern)


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into unquoted fields, for use when the field count is unknown."""

    def unquote(field: Column) -> Column:
        closing_quote_pos = F.length(
            F.regexp_extract(field, rf"\A{_QUOTED_PATTERN}*+", 0)
        )
        unescaped = replace_literal(
            field.substr(F.lit(2), closing_quote_pos - 2), '""', '"'
        )
        text = F.concat(unescaped, F.substr(field, closing_quote_pos + 1))
        return F.when(field.startswith('"'), text).otherwise(field)

    return F.transform(split_raw_fields(record, separator), unquote)


def quoted(field: Column) -> Column:
    """Quote and escape a string so that it always parses as a single field."""
    return F.concat(F.lit('"'), replace_literal(field, '"', '""'), F.lit('"'))


def parse_record_to_struct(
    record: Column, separator: str, field_names: Sequence[str]
) -> Column:
    """Parse a record into a struct of strings. Blank and missing fields are null."""
    # Spark's parser treats text after a closing quote differently, so requote such records first.
    regular_field_pattern = f'(?:{_QUOTED_PATTERN}++|(?!")[^{separator}]*+){separator}'
    has_text_after_quote = record.contains('"') & record.rlike(
        rf"\A(?:{regular_field_pattern})*+{_QUOTED_PATTERN}++[^{separator}]"
    )
    requoted = F.array_join(
        F.transform(split_fields(record, separator), quoted), separator
    )
    schema = to_ddl(dict.fromkeys(field_names, "string"))
    options = {**_DIALECT, "sep": separator}
    return F.from_csv(
        F.when(has_text_after_quote, requoted).otherwise(record), schema, options
    )


def parse_header_names(separator: str) -> Column:
    """Parse the column names from a header ``record``."""
    return split_fields(F.ltrim("record", F.lit(BYTE_ORDER_MARK)), separator)


def read_records(
    spark: SparkSession,
    path: str,
    separator: str | Column | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read the records of one file, or of all ``.csv`` files under a folder, with relative paths.

    ``separator`` is a comma, a tab, or an expression over ``path`` that returns one, or null to
    skip a file. If omitted, a file is treated as tab-separated when its first line contains a tab.

    Spark's multi-line reader assigns each file to a single task. This function instead reads files
    in splits as plain lines. Each split is summarized for both possible starting quote states, and
    a prefix scan over a file's summaries gives each split its actual state and first record number.

    An unclosed quoted field would consume the rest of its file, so it fails the job with an error
    naming the file. If ``strict`` is false, each line of such a file becomes a record instead,
    flagged in the ``unclosed`` column.
    """
    lines_df = spark.read.text(
        files.literal(path), lineSep="\n", **_ALL_CSV_FILES
    ).select(
        _to_relative_path(spark, path, "_metadata.file_path"),
        F.col("_metadata.file_block_start").alias(SLICE_COLUMN),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    if separator is None:
        lines_df = lines_df.join(_infer_separators(lines_df), ["path", SLICE_COLUMN])
    else:
        lines_df = lines_df.withColumn("separator", F.lit(separator)).filter(
            F.isnotnull("separator")
        )
    line = F.col("line")
    end_states = [
        _ends_inside_quotes(line),
        ~line.contains('"') | _ends_inside_quotes(F.concat(F.lit('"'), line)),
    ]
    lines_df = with_columns_no_pushdown(
        lines_df, dict(zip(_QUOTE_STATE_COLUMNS, end_states))
    )

    split_window = Window.partitionBy("path", SLICE_COLUMN).orderBy("line_id")
    start_states_df = _compute_split_start_states(lines_df, split_window, strict)
    line_states_df = _accumulate_quote_states(
        lines_df.join(start_states_df, ["path", SLICE_COLUMN]), split_window
    )
    ends_record = F.expr("NOT if(starts_inside, from_inside, from_outside)")
    record_number = F.col("records_before") + F.count_if(ends_record).over(
        _before(split_window)
    )
    line_number = F.col("lines_before") + F.row_number().over(split_window) - 1
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(SLICE_COLUMN, "line_id", "line"))
    )
    record = F.regexp_replace(F.array_join(sorted_lines["line"], "\n"), r"\r\z", "")
    records_df = (
        line_states_df.withColumn(
            "record_no", F.when(F.col("unclosed"), line_number).otherwise(record_number)
        )
        .groupBy("path", "record_no")
        .agg(record.alias("record"), F.max("unclosed").alias("unclosed"))
    )
    return records_df.drop("unclosed") if strict else records_df


def _infer_separators(lines_df: DataFrame) -> DataFrame:
    """Infer each split's ``separator`` from the first line of its file."""
    first_line_has_tab = F.min_by(F.col("line").contains(TAB), "line_id")
    header_has_tab = F.first(first_line_has_tab).over(
        Window.partitionBy("path").orderBy(SLICE_COLUMN)
    )
    separator = F.when(header_has_tab, TAB).otherwise(COMMA).alias("separator")
    return staged(lines_df.groupBy("path", SLICE_COLUMN).agg(separator), "separators")


def _ends_inside_quotes(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""

    def has_unclosed_field(separator: str) -> Column:
        closed_field_pattern = f'{_QUOTED_PATTERN}*+(?!")[^{separator}]*+{separator}'
        return line.rlike(rf'\A(?:{closed_field_pattern})*+{_QUOTED_PATTERN}*+"')

    is_unclosed = F.when(F.col("separator") == TAB, has_unclosed_field(TAB)).otherwise(
        has_unclosed_field(COMMA)
    )
    return line.contains('"') & is_unclosed


def _accumulate_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition through that row.

    A transition preserves the state, flips it, or resets it to a fixed value. The current state is
    therefore the value of the last reset with all later flips applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flip_count = F.count_if(F.expr("from_outside AND NOT from_inside")).over(
        running_window
    )
    reset_state = F.expr(
        "CASE WHEN from_outside = from_inside THEN from_outside != flipped END"
    )
    end_states = [
        F.expr(f"coalesce(settled, {start_state}) != flipped")
        for start_state in ("false", "true")
    ]
    return (
        transitions_df.withColumn("flipped", flip_count % 2 == 1)
        .withColumn(
            "settled", F.last(reset_state, ignorenulls=True).over(running_window)
        )
        .withColumns(dict(zip(_QUOTE_STATE_COLUMNS, end_states)))
    )


def _compute_split_start_states(
    lines_df: DataFrame, split_window: WindowSpec, strict: bool
) -> DataFrame:
    """Compute whether each split ``starts_inside`` quotes, and its record and line offsets.

    ``unclosed`` flags splits whose file ends inside a quoted field.
    """
    splits_df = (
        _accumulate_quote_states(lines_df, split_window)
        .groupBy("path", SLICE_COLUMN)
        .agg(
            F.count("*").alias("lines"),
            *[
                F.count_if(~F.col(name)).alias(f"records_{name}")
                for name in _QUOTE_STATE_COLUMNS
            ],
            *[F.max_by(name, "line_id").alias(name) for name in _QUOTE_STATE_COLUMNS],
        )
    )
    file_window = Window.partitionBy("path").orderBy(SLICE_COLUMN)
    is_unclosed = F.max_by("from_outside", SLICE_COLUMN).over(
        Window.partitionBy("path")
    )
    if strict:
        quote_error = F.raise_error(F.concat(F.lit("unpaired quote in "), "path"))
        is_unclosed = F.when(is_unclosed, quote_error).otherwise(False)
    split_states_df = _accumulate_quote_states(splits_df, file_window).withColumns(
        {
            "starts_inside": F.lag("from_outside", 1, False).over(file_window),
            "unclosed": is_unclosed,
        }
    )
    record_count = F.expr(
        "if(starts_inside, records_from_inside, records_from_outside)"
    )
    offsets = [
        F.zeroifnull(F.sum(count).over(_before(file_window))).alias(f"{name}_before")
        for name, count in {"records": record_count, "lines": F.col("lines")}.items()
    ]
    return split_states_df.select(
        "path", SLICE_COLUMN, "starts_inside", "unclosed", *offsets
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def list_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """List ``path`` and ``size_bytes`` for the files ``read_records`` reads, using file metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**_ALL_CSV_FILES)
        .load(files.literal(path))
    )
    sizes_df = files_df.select(
        _to_relative_path(spark, path, "_metadata.file_path"), "length"
    )
    # A scan skips empty files, so they only appear in the file listing.
    uris_df = spark.createDataFrame(
        pa.table({"name": pa.array(files_df.inputFiles(), pa.string())})
    )
    paths_df = uris_df.select(_to_relative_path(spark, path, "name"))
    return paths_df.join(sizes_df, "path", "full").fillna(0).toDF("path", "size_bytes")


def _to_relative_path(spark: SparkSession, root: str, uri_column: str) -> Column:
    root_pattern = (
        rf"\A[^:/]+:(?://[^/]*)?/(?:[^/]+/){{{files.get_folder_depth(spark, root)}}}"
    )
    return F.url_decode(
        replace_literal(F.regexp_replace(uri_column, root_pattern, ""), "+", "%2B")
    ).alias("path")


def append_delimited(df: DataFrame, folder: str, separator: str) -> None:
    """Append rows to a folder of delimited files, each with a header. Nulls become empty fields."""
    writer = df.write.mode("append").options(
        **_build_csv_options(separator), emptyValue=""
    )
    writer.csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, separator: str, columns: Columns
) -> DataFrame:
    """Read ``append_delimited`` output. Blank fields are empty for strings and null for numbers."""
    reader = spark.read.schema(to_ddl(columns)).options(
        **_build_csv_options(separator), multiLine=True, mode="FAILFAST"
    )
    return reader.csv(files.literal(folder)).fillna("")


def _build_csv_options(separator: str) -> dict[str, str]:
    return {
        **_DIALECT,
        "sep": separator,
        "lineSep": "\n",
        "header": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    }
