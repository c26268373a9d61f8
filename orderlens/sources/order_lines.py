"""Reading, checking and typing raw order lines.

The raw table has one row per exported order line. Typing keeps every row
(repeats included); only the order-date text is parsed, and NaN money values
become NULL. Column pruning and filters still reach the Parquet scan, because
typing is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import nan_to_null, order_day

RAW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("placed_gmv", T.DoubleType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

TYPED_COLUMNS = [
    "order_id",
    "user_id",
    "order_date",
    "sku_id",
    "quantity",
    "placed_gmv",
    "warehouse_name",
    "exported_at",
]


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless every expected column is present, by name, with its type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``order_lines`` table, schema-checked, values untouched."""
    df = spark.read.parquet(table_path(data_dir, "order_lines"))
    return check_schema(df, RAW_SCHEMA, "order_lines")


def type_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines: ``order_date`` as a date (NULL when unreadable),
    ``placed_gmv`` with NaN as NULL, plus ``raw_order_date``, the original text."""
    return raw.select(
        "order_id",
        "user_id",
        order_day(F.col("order_date")).alias("order_date"),
        "sku_id",
        "quantity",
        nan_to_null(F.col("placed_gmv")).alias("placed_gmv"),
        "warehouse_name",
        "exported_at",
        F.col("order_date").alias("raw_order_date"),
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines read from ``data_dir``; the input of every analysis."""
    return type_lines(read_raw_lines(spark, data_dir))


def load_order_lines(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed table and a quarantine of rows with a missing or unreadable date.

    Every row goes to the clean table with ``date_ok``; rows with ``date_ok``
    false are also written, with their raw text, to the quarantine table.
    Returns the clean table as read back from storage.
    """
    check_schema(raw, RAW_SCHEMA, "order_lines")
    typed = type_lines(raw).withColumn("date_ok", F.col("order_date").isNotNull())
    typed.write.mode("errorifexists").parquet(clean_path)
    clean = raw.sparkSession.read.parquet(clean_path)
    (
        clean.where(~F.col("date_ok"))
        .select(*RAW_COLUMNS[:2], "raw_order_date", *RAW_COLUMNS[3:])
        .write.mode("errorifexists")
        .parquet(quarantine_path)
    )
    return clean.select(*TYPED_COLUMNS, "raw_order_date", "date_ok")


# Independent SQL (DuckDB) for the typed order lines, used by tests to state
# independently what each query returns. The order-day rule is the same
# pattern and calendar check as ``order_day``.
TYPED_LINES_SQL = """
SELECT order_id, user_id,
       CASE WHEN regexp_full_match(order_date,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date,
       sku_id, quantity,
       CASE WHEN isnan(placed_gmv) THEN NULL ELSE placed_gmv END AS placed_gmv,
       warehouse_name, exported_at, order_date AS raw_order_date
FROM order_lines
"""
