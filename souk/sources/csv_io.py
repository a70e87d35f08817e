"""CSV exchange of the store tables.

The dialect: UTF-8, one header row of column names, comma separated, fields
quoted only where needed with inner quotes doubled, values never trimmed.
A null is an empty field and an empty string is a quoted empty field, so the
two stay apart. Timestamps keep their microseconds.

Reading checks the header against the declared columns, accepts CRLF or LF
line ends and quoted line breaks, and sets malformed lines aside with their
raw text instead of failing the load or dropping them silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.session import checkpointed
from souk.sources.schemas import LOAD_ORDER, SCHEMAS
from souk.sources.store import Store

CORRUPT = "_corrupt_record"
# What the reader returns for a quoted empty field, turned back into an empty
# string afterwards; Spark would otherwise read it as null, like an unquoted one.
EMPTY_MARK = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def write_csv_table(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as a CSV folder in the store's dialect."""
    writer = df.write.mode("error")
    for key, value in {**WRITE_OPTIONS, **options}.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Read a CSV folder of ``table`` with its declared schema.

    Returns ``(rows, malformed)``: the parsed rows, and the lines that did
    not parse (column ``raw_line``). A header whose names differ from the
    declared columns fails the read. The parse is written once to the work
    folder, so both outputs come from one pass over the files.
    """
    schema = SCHEMAS[table]
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.read.schema(with_corrupt)
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    parsed = checkpointed(reader.csv(path))
    rows = parsed.where(F.col(CORRUPT).isNull()).select(*[
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
    malformed = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    return rows, malformed


def mismatched_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in one multiset more often than in the other, with multiplicity."""
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def export_csv_tables(store: Store, out_dir: str,
                      tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Write every table as a CSV folder under ``out_dir`` and check the round trip.

    One row per table: rows_written, rows_read and mismatched_rows (which a
    lossless round trip keeps at 0).
    """
    spark = store.spark
    frames = []
    for table in tables:
        source = store.raw(table)
        path = f"{out_dir.rstrip('/')}/{table}"
        write_csv_table(source, path)
        back, _ = read_csv_table(spark, path, table)
        written = source.agg(F.count(F.lit(1)).alias("rows_written"))
        read = back.agg(F.count(F.lit(1)).alias("rows_read"))
        diff = mismatched_rows(source, back).agg(F.count(F.lit(1)).alias("mismatched_rows"))
        frames.append(_one_row(table, written, read, diff))
    return reduce(lambda x, y: x.unionByName(y), frames)


def _one_row(table: str, *single_rows: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side (each has exactly one row)."""
    keyed = [df.withColumn("_k", F.lit(1)) for df in single_rows]
    joined = reduce(lambda x, y: x.join(y, "_k"), keyed).drop("_k")
    return joined.select(F.lit(table).alias("table_name"), *joined.columns)


def import_csv_tables(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Read CSV folders of store tables; count parsed and malformed lines.

    ``folders`` maps a table name to its CSV folder. One row per table:
    rows_parsed and rows_malformed.
    """
    frames = []
    for table, path in folders.items():
        rows, malformed = read_csv_table(spark, path, table)
        frames.append(_one_row(
            table,
            rows.agg(F.count(F.lit(1)).alias("rows_parsed")),
            malformed.agg(F.count(F.lit(1)).alias("rows_malformed"))))
    return reduce(lambda x, y: x.unionByName(y), frames)
