"""Event CSV files: strict parsing of uploads, and the CSV dialect used for exports.

Uploads are read line by line, so files are splittable and a malformed line cannot corrupt adjacent
records. Spark's CSV parser is too permissive on its own (for example, it accepts non-ASCII digits),
so each line is first validated against a regex built from the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.sources.inputs import EVENT_COLUMNS, EVENT_SCHEMA

# Event file header; the last column maps to event_ts.
CSV_COLUMNS = ("user_id", "item_id", "category_id", "behavior_type", "timestamp")
HEADER = ",".join(CSV_COLUMNS)

# Embedded quotes are escaped by doubling. Without the second option the parser drops NUL characters.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Exports preserve whitespace and line breaks so that every value round-trips.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    **_QUOTE_OPTIONS,
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable (one task reads each), so keep them small.
    "maxRecordsPerFile": "2000000",
}

# File systems limit directory names to 255 bytes.
_MAX_FOLDER_NAME_CHARS = 240
_UNPARSED = "unparsed"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read raw events from a directory of CSV files exported by this library."""
    return spark.read.schema(EVENT_SCHEMA).options(**CSV_OPTIONS).csv(path)


def write_uploads(lines: DataFrame, path: str) -> None:
    """Append (file_name, line_text) rows to an upload directory.

    Each upload is written to a partition `upload=<name>.d` as one file, or as several part files if
    it is too large for one task. Long names continue in nested partitions such as `more1=<rest>.d`.
    """
    text = F.col("line_text")
    escaped_name = _escape_file_name(F.col("file_name"))
    (max_name_length,) = lines.agg(F.max(F.length(escaped_name))).first()
    chunk_starts = range(1, (max_name_length or 1) + 1, _MAX_FOLDER_NAME_CHARS)
    partition_cols = {
        f"more{depth}" if depth else "upload": F.concat(
            escaped_name.substr(start, _MAX_FOLDER_NAME_CHARS), F.lit(".d")
        )
        for depth, start in enumerate(chunk_starts)
    }
    # Readers strip a byte order mark at the start of a file; prepend a blank line to preserve it.
    bom_safe_text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
    )
    value = bom_safe_text.otherwise(text).alias("value")
    output_df = lines.withColumns(partition_cols).select(*partition_cols, value)
    output_df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(
        *partition_cols
    ).text(path)


def read_uploads(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read (file_name, line_text) rows from all plain files and `upload=` partitions under `path`.

    Pass `spark.read` for a batch read of existing files or `spark.readStream` to pick up new ones.
    """
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        _extract_upload_name().alias("file_name"), F.col("value").alias("line_text")
    )


def _escape_file_name(file_name: Column) -> Column:
    """URL-encode a file name, replacing % with ~ so file systems and URIs do not escape it again."""
    encoded = F.replace(F.url_encode(file_name), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%"), F.lit("~"))


def _extract_upload_name() -> Column:
    path_suffix = F.substring_index("_metadata.file_path", "/upload=", -1)
    escaped_name = F.regexp_replace(path_suffix, r"\.d/(?:[^/]*+$|more[0-9]+=)", "")
    return F.when(
        path_suffix.rlike(r"^[^/]*(?:\.d/more[0-9]+=[^/]*)*\.d/[^/]*+$"),
        F.url_decode(F.replace(escaped_name, F.lit("~"), F.lit("%"))),
    ).otherwise(
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, then add the five parsed event columns and a `well_formed` flag.

    After one trailing carriage return is stripped, a line is well formed if it has exactly five
    fields, unquoted or double-quoted, and all except `behavior_type` are empty or a 64-bit integer.
    Empty fields become null; whitespace is not trimmed.
    """
    text, line = F.col("line_text"), F.col("line")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    schema = StructType([*EVENT_SCHEMA, StructField(_UNPARSED, StringType())])
    options = {**_QUOTE_OPTIONS, "columnNameOfCorruptRecord": _UNPARSED}
    fields = F.from_csv(line, schema.simpleString(), options)
    # Up to 18 digits always fit in a long, so only longer numbers need the parser's overflow check.
    well_formed = (
        F.when(line.rlike(_build_line_pattern("{1,18}+")), True)
        .when(line.rlike(_build_line_pattern("++")), fields[_UNPARSED].isNull())
        .otherwise(False)
    )
    return (
        lines.withColumn("line", stripped)
        .filter((F.trim(line) != "") & (line != HEADER))
        .select(
            *lines.columns, fields.alias("fields"), well_formed.alias("well_formed")
        )
        .select(
            *lines.columns, *(f"fields.{name}" for name in EVENT_COLUMNS), "well_formed"
        )
    )


def _build_line_pattern(digit_quantifier: str) -> str:
    """Build a regex for a line of the event schema, using `digit_quantifier` for integer fields."""
    number = f"[+-]?[0-9]{digit_quantifier}"
    integer_field = f'(?:{number}|"(?:{number})?")?'
    text_field = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
    field_patterns = (
        text_field if f.dataType == StringType() else integer_field
        for f in EVENT_SCHEMA
    )
    return rf"\A{','.join(field_patterns)}\z"
