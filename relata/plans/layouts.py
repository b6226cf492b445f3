"""Storage layouts that make point and range lookups cheap on Parquet.

Parquet has no index; each layout is a write job whose reads prune by
partition directory or by row-group min/max statistics. Every layout is
range-partitioned on its lookup key before writing, so one key's rows are
split across several files when they are many (the hot sender account holds a
tenth of the ledger) and no task writes a whole hot key alone. Each job
returns the stored layout read back; the lookup helpers filter it the way a
reader would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.json import json_field_text, json_number_texts, json_object_fields
from relata.session import new_output_dir
from relata.sources import reads
from relata.sources.schemas import SCHEMAS

LEDGER_COLUMNS = ["transaction_id", "from_account_id", "to_account_id", "amount", "currency",
                  "exchange_rate", "amount_kzt", "type", "status", "created_at", "completed_at",
                  "description"]


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_ledger_by_date(ledger_txns: DataFrame, path: str) -> None:
    """Ledger partitioned by calendar day of created_at, each day's files
    sorted by created_at. Range partitioning on (day, created_at) splits a
    busy day over several writers."""
    (ledger_txns.withColumn("day", F.to_date("created_at"))
     .repartitionByRange(_partitions(ledger_txns), "day", "created_at")
     .sortWithinPartitions("day", "created_at")
     .write.mode("errorifexists").partitionBy("day").parquet(path))


def read_ledger_by_date(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["ledger_txns"] + ", day DATE").parquet(path)


def ledger_range(layout: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with start <= created_at < end; the day predicate prunes
    partition directories, the created_at predicate row groups."""
    return layout.filter((F.col("day") >= F.lit(start.date())) & (F.col("day") <= F.lit(end.date()))
                         & (F.col("created_at") >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col("created_at") < F.lit(end).cast("timestamp_ntz")))


@reads
def layout_ledger_by_date(ledger_txns: DataFrame) -> DataFrame:
    """Rewrite the ledger laid out by day; returns the stored layout."""
    path = new_output_dir(ledger_txns.sparkSession, "ledger_by_date")
    write_ledger_by_date(ledger_txns, path)
    return read_ledger_by_date(ledger_txns.sparkSession, path).select(*LEDGER_COLUMNS, "day")


LAYOUT_LEDGER_BY_DATE_SQL = "SELECT *, CAST(created_at AS DATE) AS day FROM ledger_txns"


def write_by_key(df: DataFrame, keys: list[str], path: str, also: list[str] | None = None) -> None:
    """Range-cluster and sort by ``keys`` so each file covers a narrow key
    range and its row-group statistics skip the rest. Columns in ``also`` get
    Bloom filters, by which lookups of one value skip row groups although
    these columns are not sorted."""
    writer = df.repartitionByRange(_partitions(df), *keys).sortWithinPartitions(*keys).write.mode("errorifexists")
    for column in also or []:
        # Parquet leaves the filter out of a column that it codes by a dictionary.
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true") \
                       .option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


@reads
def layout_active_accounts(bank_accounts: DataFrame) -> DataFrame:
    """The active accounts stored apart, clustered and sorted by customer."""
    spark = bank_accounts.sparkSession
    path = new_output_dir(spark, "active_accounts")
    write_by_key(bank_accounts.filter(F.col("is_active") == F.lit(True)), ["customer_id"], path)
    return spark.read.schema(SCHEMAS["bank_accounts"]).parquet(path)


LAYOUT_ACTIVE_ACCOUNTS_SQL = "SELECT * FROM bank_accounts WHERE is_active = TRUE"


def active_accounts_of(layout: DataFrame, customer_id: int) -> DataFrame:
    return layout.filter(F.col("customer_id") == customer_id)


@reads
def layout_customer_email_key(bank_customers: DataFrame) -> DataFrame:
    """A lower-cased e-mail key per customer, stored sorted by the key; a
    lookup compares ``lower(x)`` with the stored key, which the scan can
    push down (a filter on ``lower(email)`` itself cannot be)."""
    spark = bank_customers.sparkSession
    path = new_output_dir(spark, "customer_email_key")
    keyed = bank_customers.select("customer_id", "email", F.lower("email").alias("email_key"))
    write_by_key(keyed, ["email_key"], path)
    return spark.read.schema("customer_id BIGINT, email STRING, email_key STRING").parquet(path)


LAYOUT_CUSTOMER_EMAIL_KEY_SQL = "SELECT customer_id, email, lower(email) AS email_key FROM bank_customers"


def customers_by_email(layout: DataFrame, email: str) -> DataFrame:
    return layout.filter(F.col("email_key") == email.lower())


def audit_key_values(audit_entries: DataFrame) -> DataFrame:
    """``log_id, key, value``: one row per top-level field of new_values
    when it is a JSON object."""
    fields = audit_entries.select("log_id", json_number_texts("new_values").alias("_numbers"),
                                  F.explode(json_object_fields("new_values")).alias("key", "_v"))
    return fields.select("log_id", "key", json_field_text("_v", "_numbers", F.col("key")).alias("value"))


@reads
def layout_audit_json_keys(audit_entries: DataFrame) -> DataFrame:
    """Key-value lookup table over the audit payloads, stored sorted by
    (key, value); finding audit rows by key or key and value becomes a
    pruned scan plus a semi join."""
    spark = audit_entries.sparkSession
    path = new_output_dir(spark, "audit_json_keys")
    write_by_key(audit_key_values(audit_entries), ["key", "value"], path)
    return spark.read.schema("log_id BIGINT, key STRING, value STRING").parquet(path)


def audit_rows_with(audit_entries: DataFrame, lookup: DataFrame, key: str,
                    value: str | None = None) -> DataFrame:
    hits = lookup.filter(F.col("key") == key)
    if value is not None:
        hits = hits.filter(F.col("value") == value)
    return audit_entries.join(hits.select("log_id"), "log_id", "left_semi")


@reads
def layout_ledger_by_pair(ledger_txns: DataFrame) -> DataFrame:
    """The ledger range-clustered and sorted by (sender, receiver). Range
    boundaries on the pair split the hot sender's rows over many files. Bloom
    filters on the receiver let a lookup without a sender skip row groups."""
    spark = ledger_txns.sparkSession
    path = new_output_dir(spark, "ledger_by_pair")
    write_by_key(ledger_txns, ["from_account_id", "to_account_id"], path, also=["to_account_id"])
    return spark.read.schema(SCHEMAS["ledger_txns"]).parquet(path)


LAYOUT_LEDGER_BY_PAIR_SQL = "SELECT * FROM ledger_txns"


def ledger_pair(layout: DataFrame, from_account_id: int, to_account_id: int) -> DataFrame:
    return layout.filter((F.col("from_account_id") == from_account_id)
                         & (F.col("to_account_id") == to_account_id))


def ledger_received(layout: DataFrame, to_account_id: int) -> DataFrame:
    return layout.filter(F.col("to_account_id") == to_account_id)
