"""Parsing raw CSV export files, held one text line per row, into typed order lines.

Every file starts with a header naming its columns in its own order (names
are matched ignoring case; extra columns such as ``channel`` are dropped).
Lines are cleaned of a byte-order mark and a trailing carriage return, split
on commas outside double quotes, and bound to the columns of their file's
header. A data line whose field count differs from its header is malformed
and goes to a quarantine table with its file, line number and text.

All of it is Spark expressions over the line table: the header of each file
is joined to its lines by file name, so files of any number and size are
parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import nan_to_null, order_day
from orderlens.sources.order_lines import check_schema, table_path

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Split on a comma only when an even number of quotes follows it, i.e. outside quotes.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?$"

PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "order_id",
    "user_id",
    "order_date",
    "sku_id",
    "quantity",
    "placed_gmv",
    "warehouse_name",
]


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``export_lines`` table, schema-checked."""
    return check_schema(spark.read.parquet(table_path(data_dir, "export_lines")), EXPORT_SCHEMA, "export_lines")


def _clean(line):
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def _unquote(field):
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def _whole(text):
    return F.when(text.rlike(WHOLE_NUMBER), F.regexp_replace(text, r"\.0+$", "").try_cast("bigint"))


def split_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, malformed)``: typed rows of well-formed data lines, and the
    malformed lines with ``file_name, line_no, line``. Without a header, all lines
    of a file are malformed."""
    lines = exports.select("file_name", "line_no", "line", _clean(F.col("line")).alias("_text"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.lower(F.col("_text")).alias("_header_text"),
        F.transform(F.split(F.lower(F.col("_text")), ","), lambda h: F.trim(h)).alias("_header"),
    )
    data = (
        lines.where(F.col("line_no") > 1)
        .join(headers, "file_name", "left")
        .where((F.col("_text") != "") & ~F.lower(F.col("_text")).eqNullSafe(F.col("_header_text")))
        .withColumn(
            "_fields",
            # Only lines holding a quote need the quote-aware (slower) separator.
            F.when(F.instr(F.col("_text"), '"') > 0, F.transform(F.split(F.col("_text"), FIELD_SEPARATOR, -1), _unquote))
            .otherwise(F.split(F.col("_text"), ",", -1)),
        )
    )
    ok = F.col("_header").isNotNull() & (F.size("_fields") == F.size("_header"))
    malformed = data.where(~ok).select("file_name", "line_no", "line")

    def field(name: str):
        pos = F.array_position(F.col("_header"), name)
        value = F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))
        return F.when(value != "", value)

    rows = data.where(ok).select(
        "file_name",
        "line_no",
        _whole(field("order_id")).alias("order_id"),
        _whole(field("user_id")).alias("user_id"),
        order_day(field("order_date")).alias("order_date"),
        field("sku_id").alias("sku_id"),
        _whole(field("quantity")).alias("quantity"),
        nan_to_null(field("placed_gmv").try_cast("double")).alias("placed_gmv"),
        field("warehouse_name").alias("warehouse_name"),
    )
    return rows, malformed


def load_csv_exports(exports: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed rows and the quarantine of malformed lines; return the
    typed table as read back from storage."""
    rows, malformed = split_exports(exports)
    rows.write.mode("errorifexists").parquet(table_dir)
    malformed.write.mode("errorifexists").parquet(quarantine_dir)
    return exports.sparkSession.read.parquet(table_dir).select(*PARSED_COLUMNS)
