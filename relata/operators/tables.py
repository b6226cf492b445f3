"""Declared table specifications and the jobs that enforce them.

A :class:`TableSpec` states what a stored table promises: its declared
schema (DDL), primary key, required columns, unique keys, foreign keys,
length limits, allowed values, row checks and column defaults. Parquet
enforces none of these, so each is evaluated as a Spark job:

* :func:`validate_tables` reports every violation over a set of related
  tables (or fails in strict mode);
* :func:`conform_types`, :func:`apply_defaults` and :func:`load_values`
  bring raw rows to the declared shape;
* :func:`insert_rows` checks new rows against the spec and the stored rows
  (one bad row fails the statement) and returns the inserted rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.operators.constraints import (ConstraintViolation, duplicate_key_rows, enforce,
                                          not_null_violations, primary_key_violations)

NOW = object()  # default marker: the statement's clock reading (``as_of``)


@dataclass
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass
class TableSpec:
    name: str
    ddl: str
    primary_key: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    allowed: dict[str, list] = field(default_factory=dict)
    checks: dict[str, Column] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def id_col(self) -> str:
        return self.schema.fields[0].name


def _tag(df: DataFrame, table: str, constraint: str, kind: str, id_col: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                     F.lit(kind).alias("kind"), F.col(id_col).cast("string").alias("row_key"))


def table_violations(df: DataFrame, spec: TableSpec,
                     parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """``table_name, constraint_name, kind, row_key`` for every violating row
    and constraint of one table. Table-check semantics: a rule whose test is
    NULL passes; NULLs never collide for UNIQUE; a NULL foreign key passes."""
    from relata.operators.constraints import foreign_key_violations
    idc, name = spec.id_col, spec.name
    parts = []
    if spec.primary_key:
        parts.append(_tag(primary_key_violations(df, spec.primary_key, idc), name,
                          "_".join(spec.primary_key) + "_primary_key", "primary_key", idc))
    if spec.not_null:
        nn = not_null_violations(df, spec.not_null, idc)
        parts.append(nn.select(F.lit(name).alias("table_name"),
                               F.concat(F.col("column"), F.lit("_not_null")).alias("constraint_name"),
                               F.lit("not_null").alias("kind"),
                               F.col("row_id").cast("string").alias("row_key")))
    for cols in spec.unique:
        parts.append(_tag(duplicate_key_rows(df, cols, idc), name, "_".join(cols) + "_unique",
                          "unique", idc))
    for fk in spec.foreign_keys:
        if parents is None or fk.parent not in parents:
            continue
        v = foreign_key_violations(df, name, fk.column, parents[fk.parent], fk.parent_column, idc)
        parts.append(_tag(v, name, f"{fk.column}_foreign_key", "foreign_key", "row_id"))
    for col, n in spec.max_length.items():
        parts.append(_tag(df.filter(F.length(F.rtrim(F.col(col))) > n), name, f"{col}_length",
                          "length", idc))
    for col, values in spec.allowed.items():
        parts.append(_tag(df.filter(~F.col(col).isin(*values)), name, f"{col}_allowed", "check", idc))
    for rule, test in spec.checks.items():
        parts.append(_tag(df.filter(~test), name, rule, "check", idc))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "table_name string, constraint_name string, kind string, row_key string")
    return reduce(lambda a, b: a.unionByName(b), parts)


def validate_tables(tables: dict[str, DataFrame], specs: list[TableSpec],
                    mode: str = "report") -> DataFrame:
    """Every declared constraint over a set of related tables. ``report``
    returns the violations; ``strict`` fails when any exists."""
    parts = [table_violations(tables[s.name], s, tables) for s in specs if s.name in tables]
    return enforce(reduce(lambda a, b: a.unionByName(b), parts), mode)


# ---------------------------------------------------------------- shaping rows

def conform_types(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Cast every column to its declared type (decimals round half up to
    their scale) and return ``(conformed, problems)``. A value that cannot be
    represented (bad text, overflow) or exceeds a length limit is a problem
    ``row_key, column, problem``; its column becomes NULL in ``conformed``."""
    idc = spec.id_col
    flags, cols = [], []
    for f in spec.schema.fields:
        if f.name not in df.columns:
            continue
        src = F.col(f.name)
        cast = src.try_cast(f.dataType)
        cols.append(cast.alias(f.name))
        flags.append(F.when(src.isNotNull() & cast.isNull(),
                            F.struct(F.lit(f.name).alias("column"), F.lit("bad value").alias("problem"))))
        if f.name in spec.max_length:
            flags.append(F.when(F.length(F.rtrim(src.cast("string"))) > spec.max_length[f.name],
                                F.struct(F.lit(f.name).alias("column"), F.lit("too long").alias("problem"))))
    conformed = df.select(*cols)
    problems = df.select(F.col(idc).cast("string").alias("row_key"),
                         F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("p")) \
        .select("row_key", "p.column", "p.problem")
    return conformed, problems


def apply_defaults(df: DataFrame, spec: TableSpec, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Fill columns absent from ``df`` with their default (NULL when none);
    ``NOW`` defaults take the one ``as_of`` stamp for every row. An explicit
    NULL in a present column stays NULL."""
    out = df
    for f in spec.schema.fields:
        if f.name in df.columns:
            continue
        value = spec.defaults.get(f.name)
        if value is NOW:
            lit = F.lit(str(as_of)).cast(f.dataType) if as_of is not None else F.localtimestamp()
        else:
            lit = F.lit(value)
        out = out.withColumn(f.name, lit.cast(f.dataType))
    return out.select(*[f.name for f in spec.schema.fields])


def fill_omitted(df: DataFrame, spec: TableSpec, listed: str, columns: list[str] | None = None) -> DataFrame:
    """Defaults for rows that each leave out other columns: the array column
    ``listed`` names those that a row fills in. A named column keeps its value,
    NULL included; any other takes its default (NULL when none), whatever it
    holds. ``columns`` are those of ``spec`` that a row may fill in (all by
    default); the others always take their default. ``NOW`` defaults are left
    to the insert, which stamps all rows alike."""
    changed = {}
    for f in spec.schema.fields:
        if f.name not in df.columns or spec.defaults.get(f.name) is NOW:
            continue
        named = F.coalesce(F.array_contains(listed, f.name), F.lit(False)) & F.lit(columns is None or f.name in columns)
        changed[f.name] = F.when(named, F.col(f.name)).otherwise(F.lit(spec.defaults.get(f.name)).cast(f.dataType))
    return df.withColumns(changed)


def load_values(spark: SparkSession, spec: TableSpec, columns: list[str], rows: list[tuple],
                as_of=None) -> DataFrame:
    """``INSERT … (columns) VALUES rows`` as a DataFrame: values given as
    text are coerced to the declared types, missing columns take defaults.
    Raises when a value cannot be represented."""
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)) if rows and all(
        isinstance(v, str) or v is None for r in rows for v in r) else spark.createDataFrame(rows, columns)
    filled = apply_defaults(raw, spec, as_of)
    conformed, problems = conform_types(filled, spec)
    bad = problems.limit(5).collect()
    if bad:
        raise ConstraintViolation(f"values do not fit {spec.name}: {bad}")
    return conformed


def add_column(df: DataFrame, name: str, dtype: str, default=None,
               if_not_exists: bool = True) -> DataFrame:
    """``ALTER TABLE … ADD COLUMN [IF NOT EXISTS]``: existing rows get the
    default, evaluated once (NULL when none)."""
    if name in df.columns:
        if if_not_exists:
            return df
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(default).cast(dtype))


def create_table(df: DataFrame, path: str, if_not_exists: bool = False) -> DataFrame:
    """Store a new table and return it. A table that is there already is an
    error, or with ``if_not_exists`` stays as it is and is returned; stored
    files are never replaced."""
    df.write.mode("ignore" if if_not_exists else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_rows(table: DataFrame, new: DataFrame, spec: TableSpec,
                parents: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Check ``new`` against the spec, against each other and against the
    stored ``table`` (keys must not collide), then return ``(inserted,
    new_table)``. One bad row fails the whole statement."""
    tagged = new.withColumn("_new", F.lit(True)).unionByName(
        table.withColumn("_new", F.lit(False)))
    problems = table_violations(tagged.drop("_new"), spec, parents)
    fresh_keys = new.select(F.col(spec.id_col).cast("string").alias("row_key"))
    bad = new.filter(F.col(spec.id_col).isNull()).limit(5).collect() \
        or problems.join(fresh_keys, "row_key", "left_semi").limit(5).collect()
    if bad:
        raise ConstraintViolation(f"insert into {spec.name} rejected: {bad}")
    return new, table.unionByName(new)


def check_range(df: DataFrame, col: str, lo, hi, id_col: str) -> DataFrame:
    """Inclusive range rule (``CHECK (c BETWEEN lo AND hi)``); NULL passes."""
    return df.filter(~F.col(col).between(lo, hi)).select(id_col, col)


def check_bound(df: DataFrame, col: str, op: str, value, id_col: str) -> DataFrame:
    """One-sided rule such as ``c > 0`` or ``c >= 0``; NULL passes."""
    c = F.col(col)
    test = {">": c > value, ">=": c >= value, "<": c < value, "<=": c <= value}[op]
    return df.filter(~test).select(id_col, col)
