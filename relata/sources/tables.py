"""Reading the stored tables under their declared schemas."""

from __future__ import annotations

import functools
import inspect

from pyspark.sql import DataFrame, SparkSession

from relata.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one stored table with its declared schema (no inference).

    Selecting ``columns`` here, or anywhere later in the plan, prunes the
    Parquet read to those columns.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).staff``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def reads(func):
    """Give a DataFrame-level job a ``from_tables(spark, tables_dir)`` runner.

    The job's leading parameters name the tables it reads; the runner scans
    them from ``tables_dir`` and passes the rest of the defaults unchanged.
    """
    params = list(inspect.signature(func).parameters.values())
    table_names = [p.name for p in params
                   if p.default is inspect.Parameter.empty and p.name in SCHEMAS]

    @functools.wraps(func)
    def from_tables(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
        frames = [read_table(spark, tables_dir, n) for n in table_names]
        return func(*frames, **kwargs)

    from_tables.__name__ = f"{func.__name__}_from_tables"
    from_tables.__doc__ = (f"Run ``{func.__name__}`` over the tables stored in "
                           f"``tables_dir``.\n\n{func.__doc__ or ''}")
    func.from_tables = from_tables
    func.table_names = table_names
    return func
