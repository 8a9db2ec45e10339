"""Read large multiline CSV files in parallel.

Because values can span lines, Spark's built-in reader uses a single task per file. However, a line starts a record if
and only if an even number of quotes precedes it. This module reads the file as lines and counts each split's quotes to
determine whether the next split starts inside a value. This assumes RFC 4180: values containing quotes must be quoted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.operators.joins import join_on
from airledger.operators.projection import compute_once
from airledger.sources.scratch import materialize

# A field that starts with a quote must have a closing quote; quotes anywhere else are literal characters.
_OPEN_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'{_OPEN_QUOTED_PATTERN}"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if it has an unterminated quoted field."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unescaped).otherwise(
            field
        )

    parsed_fields = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        unquote,
    )
    is_well_formed = record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_well_formed, parsed_fields
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` with its encoded ``file_url`` and ``run``, the start offset of its input split."""
    lines_df = spark.read.text(list(paths), lineSep="\n")
    return lines_df.selectExpr(
        "_metadata.file_path AS file_url",
        "_metadata.file_block_start AS run",
        "value AS line",
    )


def read_csv_by_position(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    keep_header: bool = False,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read records by position into string ``columns``, with ``file_url`` and a zero-based ``row_no`` per file.

    Empty or missing fields are null, and blank lines are skipped. With ``keep_header``, the first record is treated as
    data. If ``header`` is given, the read fails for any file whose header doesn't match.
    """
    lines_df = read_lines(spark, paths).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    running_window = (
        Window.partitionBy("file_url", "run")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # It isn't known yet whether a split starts inside a quoted value, so keep a running record count for both cases.
    lines_df = (
        lines_df.withColumn(
            "quotes",
            F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'))),
        )
        .withColumn("is_blank", F.col("line").isin("", "\r"))
        .withColumn(
            "is_odd", (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 1
        )
        .withColumn(
            "odd_lines",
            F.count_if(F.expr("is_odd AND NOT is_blank")).over(running_window),
        )
        .withColumn(
            "even_lines",
            F.count_if(F.expr("NOT is_odd AND NOT is_blank")).over(running_window),
        )
    )
    if header:
        is_first_line = F.expr(
            "run = 0 AND odd_lines + even_lines = 1 AND NOT is_blank"
        )
        matches_header = split_fields(_strip_carriage_return(F.col("line"))).eqNullSafe(
            F.lit(list(header))
        )
        lines_df = _raise_error_if(
            lines_df,
            is_first_line & ~matches_header,
            f"doesn't have the header {','.join(header)}",
        )

    records_df = compute_once(
        _assemble_records(materialize(lines_df)),
        fields=split_fields(_strip_carriage_return(F.col("line"))),
    )
    values = (
        F.nullif(F.get("fields", i), F.lit("")).alias(column)
        for i, column in enumerate(columns)
    )
    row_no = F.col("record_no") - (1 if keep_header else 2)
    return records_df.filter(row_no >= 0).select(
        *values, "file_url", row_no.alias("row_no")
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return each full record as ``line`` with a one-based ``record_no``. Only the few multiline records shuffle."""
    preceding_window = (
        Window.partitionBy("file_url")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_count = F.expr("IF(starts_inside, odd_lines, even_lines)")
    splits_df = (
        lines_df.groupBy("file_url", "run")
        .agg(
            F.sum("quotes").alias("quotes"),
            *(F.max(name).alias(name) for name in ("odd_lines", "even_lines")),
        )
        .withColumn(
            "starts_inside",
            F.coalesce(F.sum("quotes").over(preceding_window) % 2 == 1, F.lit(False)),
        )
        .select(
            "file_url",
            "run",
            "starts_inside",
            F.coalesce(F.sum(record_count).over(preceding_window), F.lit(0)).alias(
                "before"
            ),
        )
    )
    lines_df = join_on(
        lines_df, materialize(splits_df), ["file_url", "run"]
    ).withColumn("record_no", F.col("before") + record_count)
    is_continuation = F.expr("is_odd != starts_inside")
    has_odd_quotes = F.expr("quotes % 2 = 1")
    single_line_df = lines_df.filter(
        ~is_continuation & ~has_odd_quotes & ~F.col("is_blank")
    ).select("file_url", "record_no", "line")

    has_stray_quote = (
        ~is_continuation
        & has_odd_quotes
        & ~F.col("line").rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_PATTERN}\z")
    )
    fragments_df = _raise_error_if(
        lines_df.filter(is_continuation | has_odd_quotes),
        has_stray_quote,
        "has a quote in a value that isn't quoted",
    )
    record_text = F.concat_ws(
        "\n", F.sort_array(F.collect_list(F.struct("run", "serial", "line")))["line"]
    )
    return single_line_df.union(
        fragments_df.groupBy("file_url", "record_no").agg(record_text)
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _raise_error_if(lines_df: DataFrame, condition: Column, message: str) -> DataFrame:
    error = F.raise_error(
        F.format_string("%s %s: %s", "file_url", F.lit(message), "line")
    )
    return lines_df.withColumn(
        "line", F.when(condition, error).otherwise(F.col("line"))
    )
