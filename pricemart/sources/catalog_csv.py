"""Landed catalog CSV files: read by header name, write in the landed files' dialect.

Dialect: comma separated, a header line, fields quoted only when they hold a comma, a double
quote or a line break, embedded double quotes doubled, leading and trailing spaces and empty
text kept as written.

Reading selects columns by each file's own header, whatever its column order and width: the
header lines are read first, then all other rows as text cells by position (``multiLine`` on,
for quoted line breaks), and every output column is picked from the position its file's header
gives it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricemart.session import materialise
from pricemart.operators.dimensions import parse_list_price
from pricemart.schemas import CATALOG_CSV_COLUMNS

# A comma outside quotes.
_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """The column names of every CSV file under ``path``: file_path, names."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        F.regexp_replace("value", "^\ufeff", "").alias("line"),
    )
    first = lines.groupBy("file_path").agg(F.min_by("line", "place").alias("line"))
    names = F.transform(F.split("line", _SEPARATOR, -1), lambda n: F.regexp_replace(F.trim(n), '^"|"$', ""))
    return first.select("file_path", names.alias("names"))


def read_positional(spark: SparkSession, path: str, width: int) -> DataFrame:
    """The data rows of all files as a list of ``width`` text cells, with file and order."""
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
    options = dict(CSV_READ_OPTIONS, header="true", enforceSchema="true")
    return spark.read.schema(schema).options(**options).csv(path).select(
        F.array(*schema.fieldNames()).alias("cells"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def scan_catalog_csv(
    spark: SparkSession, path: str, rejects_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the catalog CSV files under ``path``.

    rows: the seven catalog columns (text exact, empty fields as '', list_price as
    decimal(10,2), null when empty, first_seen as a date) plus ``file_name`` and ``line_no``
    (1-based data line within its file) that give arrival order. rejects: lines whose list
    price is not readable, with the original text; they are also appended to
    ``rejects_path`` when given. A missing path raises, and so does a file whose header lacks
    one of the catalog columns.
    """
    headers = materialise(read_headers(spark, path))
    lacking = headers.select("file_path", F.array_except(F.array(*map(F.lit, CATALOG_CSV_COLUMNS)), "names").alias("lacks"))
    faulty = lacking.where(F.size("lacks") > 0).first()
    if faulty:
        raise ValueError(f"{faulty['file_path']} has no column {', '.join(faulty['lacks'])}")
    width = headers.agg(F.max(F.size("names"))).first()[0] or len(CATALOG_CSV_COLUMNS)
    data = read_positional(spark, path, width).join(headers, "file_path")
    by_name = {name: F.try_element_at("cells", F.array_position("names", name).cast("int")) for name in CATALOG_CSV_COLUMNS}
    line_no = F.row_number().over(Window.partitionBy("file_path").orderBy("row_id"))
    texts = data.select(
        "file_name",
        "file_path",
        line_no.alias("line_no"),
        *[F.coalesce(by_name[name], F.lit("")).alias(name) for name in CATALOG_CSV_COLUMNS],
    )
    value, readable = parse_list_price(F.col("list_price"))
    rows = texts.where(readable).select(
        *[c for c in CATALOG_CSV_COLUMNS if c not in ("list_price", "first_seen")],
        value.alias("list_price"),
        F.try_to_date(F.col("first_seen")).alias("first_seen"),
        "file_name",
        "line_no",
    )
    rejects = texts.where(~readable).select(
        "file_name", "line_no", "sku", "list_price", F.lit("unreadable_list_price").alias("reason")
    )
    if rejects_path:
        rejects.write.mode("append").parquet(rejects_path)
    return rows, rejects


def plain_decimal(amount: Column) -> Column:
    """An amount in decimal digits without exponent, with at least one after the point."""
    digits = amount.cast("string")
    plain = F.regexp_replace(digits.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.coalesce(F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain), digits)


def write_catalog_csv(catalog: DataFrame, path: str) -> bool:
    """Overwrite the catalog CSV at ``path`` (one file, with header) unless there are no rows.

    Returns whether anything was written; with no rows an existing catalog stays untouched.
    The catalog holds one row per product, so it is written by a single task as one file.
    """
    rows = catalog.withColumn("list_price", plain_decimal(F.col("list_price")))
    rows = materialise(rows.select(*CATALOG_CSV_COLUMNS))
    if rows.isEmpty():
        return False
    rows.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return True


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """A written catalog CSV read back with its header, every column as text."""
    schema = StructType([StructField(c, StringType()) for c in CATALOG_CSV_COLUMNS])
    opts = dict(CSV_READ_OPTIONS, header="true")
    df = spark.read.schema(schema).options(**opts).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATALOG_CSV_COLUMNS])
