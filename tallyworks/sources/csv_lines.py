"""Assemble CSV records from text lines, which Spark can read in parallel at any file size.

Spark's CSV data source reads a whole file in one task if quoted fields may contain line breaks.
Counting quotes avoids that. Quotes come in pairs, so a line with an odd number of them (an
"odd-quote line") is the first or last line of a multiline record. Nothing is decoded here, so this
works for any ASCII-compatible encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from tallyworks.sources import files
from tallyworks.sources.conversion import SOURCE_FILE

MAX_HEADER_BYTES = 64 * 1024

# Without a limit, two stray quotes could merge all lines between them into one record in one task.
MOST_RECORD_LINES = 100_000


def outline_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Group the non-empty ``files`` by ``header``, ``has_line_breaks`` and ``is_cut_off``."""
    first_line = min_by("line", when(col("split") == 0, col("position")))
    return (
        _read_lines(spark, paths)
        .groupBy(SOURCE_FILE)
        .agg(
            substring(_strip_line_ending(first_line), 1, MAX_HEADER_BYTES).alias(
                "header"
            ),
            (F.sum("odd") > 0).alias("has_line_breaks"),
            (F.sum("odd") % 2 == 1).alias("is_cut_off"),
            # Including collect_set makes Spark use hash-based instead of sort-based aggregation.
            collect_set(SOURCE_FILE).alias("files"),
        )
        .groupBy("header", "has_line_breaks", "is_cut_off")
        .agg(flatten(collect_list("files")).alias("files"))
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], has_line_breaks: bool
) -> DataFrame:
    """Read each ``record`` as bytes, including header rows, without its trailing LF or CRLF."""
    lines = _read_lines(spark, paths)
    if has_line_breaks:
        lines = _merge_multiline_records(lines)
    return lines.select(SOURCE_FILE, _strip_line_ending(col("line")).alias("record"))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    The number of preceding odd-quote lines identifies the record a line continues, if any. This
    prefix sum is computed across a file's splits and then within each split, so no task processes
    a whole file. A record over the line limit loses its closing quote and later fails validation.
    """
    split_window = Window.partitionBy(SOURCE_FILE, "split").orderBy("position")
    lines_since_odd_quote = coalesce(
        col("position")
        - _last_odd_quote_position().over(
            split_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        col("since_odd") + row_number().over(split_window),
    )
    # The files are scanned twice. If Spark splits them differently, fail rather than lose lines.
    split_offset = coalesce(
        "before", raise_error("The files were split anew; load again.")
    )
    preceding_odd_count = split_offset + F.sum("odd").over(split_window) - col("odd")
    indexed_df = lines.join(
        _compute_split_offsets(lines), [SOURCE_FILE, "split"], "left"
    )
    indexed_df = indexed_df.withColumns(
        {"before": preceding_odd_count, "since_odd": lines_since_odd_quote}
    )
    is_record_start = col("before") % 2 == 0
    # With the limit applied here, both branches below need the same columns and share their scans.
    index_in_record = when(is_record_start, 0).otherwise(col("since_odd"))
    indexed_df = indexed_df.filter(index_in_record < MOST_RECORD_LINES)
    is_single_line = is_record_start & (col("odd") == 0)
    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))["line"]
    merged_df = (
        indexed_df.filter(~is_single_line)
        .groupBy(SOURCE_FILE, shiftright("before", 1))
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    output_columns = [SOURCE_FILE, "line"]
    return (
        indexed_df.filter(is_single_line)
        .select(output_columns)
        .union(merged_df.select(output_columns))
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """For each split, count the odd-quote lines ``before`` it and the lines since the last one."""
    file_window = Window.partitionBy(SOURCE_FILE).orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_odd_quote_line = F.max(col("end") - col("after_odd")).over(preceding_splits)
    return (
        lines.groupBy(SOURCE_FILE, "split")
        .agg(
            F.sum("odd").alias("odd"),
            count("*").alias("lines"),
            (F.max("position") - _last_odd_quote_position()).alias("after_odd"),
        )
        .withColumn("end", F.sum("lines").over(file_window))
        .select(
            SOURCE_FILE,
            "split",
            (F.sum("odd").over(file_window) - col("odd")).alias("before"),
            (col("end") - col("lines") - last_odd_quote_line).alias("since_odd"),
        )
    )


def _last_odd_quote_position() -> Column:
    return F.max(when(col("odd") == 1, col("position")))


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(list(map(files.escape_glob, paths)), lineSep="\n").select(
        col("_metadata.file_path").alias(SOURCE_FILE),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
        (quote_count % 2).alias("odd"),
    )


def _strip_line_ending(line: Column) -> Column:
    length = octet_length(line) - line.endswith("\r").cast("int")
    return substring(line.cast("binary"), 1, length)
