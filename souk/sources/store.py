"""The store: the nine raw tables of one marketplace, read lazily.

Raw exports repeat rows. Every report counts an exactly repeated row once, so
``Store.rows`` hands out the distinct rows of a table. For tables whose key
identifies the row (see ``KEY_IDENTIFIES_ROW``) that is one row per key, which
is cheaper to keep narrow: only the asked-for columns are read, and the result
is hash-partitioned on the key, ready for a join on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from souk.session import bound_task_size
from souk.sources.schemas import KEY_IDENTIFIES_ROW, LOAD_ORDER, PRIMARY_KEYS, SCHEMAS


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one stored table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(root, table))


class Store:
    """A bundle of the store's tables, by name."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 root: str | None = None, distinct: bool = False):
        self.spark = spark
        self.root = root
        self.distinct = distinct
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def open(cls, spark: SparkSession, root: str, distinct: bool = False) -> Store:
        """The store whose tables lie in ``root`` as ``<table>.parquet``.

        ``distinct=True`` declares that no table repeats a row, as with the
        tables ``load_tables`` writes; reports then skip the de-duplication
        shuffle, which on raw exports is a full shuffle of every table read.
        """
        bound_task_size(spark)
        return cls(spark, root=root, distinct=distinct)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame],
                    distinct: bool = False) -> Store:
        return cls(spark, frames=frames, distinct=distinct)

    def raw(self, table: str) -> DataFrame:
        """The table as stored, repeats and all."""
        if table not in self._frames:
            if self.root is None:
                raise KeyError(f"the store has no table {table!r}")
            self._frames[table] = read_table(self.spark, self.root, table)
        return self._frames[table]

    def rows(self, table: str, columns: Iterable[str] | None = None,
             by: str | None = None) -> DataFrame:
        """Distinct rows of a table, optionally narrowed to some columns.

        Narrowing happens after de-duplication for tables whose rows carry no
        identifying key, since two rows may differ only in a dropped column.

        ``by`` names a near-unique column (such as a line id) that the caller
        is about to join or group on. For a table whose key identifies its
        rows, the rows are then hash-partitioned on ``by`` once and
        de-duplicated on ``(by, key)`` inside that partitioning, so the same
        shuffle serves both the de-duplication and the join.
        """
        df = self.raw(table)
        cols = list(columns) if columns is not None else None
        if self.distinct:
            return df.select(*cols) if cols is not None else df
        if table in KEY_IDENTIFIES_ROW:
            key = PRIMARY_KEYS[table]
            if cols is not None:
                df = df.select(*([key] + [c for c in cols if c != key]))
            if by is not None and by != key:
                out = df.repartition(by).dropDuplicates([by, key])
            else:
                out = df.dropDuplicates([key])
            return out.select(*cols) if cols is not None else out
        out = df.distinct()
        return out.select(*cols) if cols is not None else out

    def with_table(self, table: str, df: DataFrame) -> Store:
        """A copy of the store with one table replaced."""
        frames = dict(self._frames)
        frames[table] = df
        return Store(self.spark, frames=frames, root=self.root, distinct=self.distinct)

    def tables(self) -> dict[str, DataFrame]:
        """All nine tables as stored."""
        return {name: self.raw(name) for name in LOAD_ORDER}


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])
