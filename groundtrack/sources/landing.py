"""Landing lines: numbering physical lines of JSON Lines files and dropping blanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# White space removed around a line: the characters Python's str.strip()
# removes, i.e. ASCII space, tab, line feed, vertical tab, form feed, carriage
# return, the separators U+001C to U+001F, and the Unicode space characters
# U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(raw: Column) -> Column:
    """raw without leading and trailing white space; inner characters untouched.

    ``btrim`` only looks at the two ends, so the cost does not grow with the
    length of the line.
    """
    return F.btrim(raw, F.lit(WHITE_SPACE))


def line_scan(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Non-blank landing lines with surrounding white space removed.

    Input has ``source_file``, ``line_number`` and ``raw``; blank lines keep
    their numbers but give no row, or with ``keep_blank`` an empty text. Extra
    input columns are carried along.
    """
    extra = [c for c in lines.columns if c not in ("source_file", "line_number", "raw")]
    stripped = lines.select("source_file", "line_number", strip_text(F.col("raw")).alias("text"), *extra)
    return stripped if keep_blank else stripped.where(F.length("text") > 0)


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number the physical lines of JSON Lines files: ``source_file, line_number, raw``.

    Files may be split across tasks. Each split's rows get consecutive ids on
    the scan; a small per-split table of row counts, prefix-summed within each
    file, turns them into 1-based line numbers. The join on that table lets
    adaptive execution broadcast it when small and shuffle it otherwise.
    """
    # Only line feeds end a line; a carriage return belongs to the text.
    scan = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("raw"),
    )
    splits = scan.groupBy("source_file", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("rows")
    )
    in_file = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("rows").over(in_file), F.lit(0)))
    numbered = scan.join(splits, ["source_file", "block_start"])
    return numbered.select(
        "source_file",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_number"),
        "raw",
    )
