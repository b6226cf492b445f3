"""Streaming jobs over the ledger, the audit log and transfer requests.

Sources are Parquet folders read as file streams under the declared schema.
Sinks:

* the alert stream appends to Parquet through the file sink, whose commit
  log makes every micro-batch land exactly once;
* aggregates are written by ``foreachBatch`` into a folder per batch id, so
  a re-executed batch overwrites its own output instead of adding to it, and
  the final table adds the batches up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table, stored as single files or as folders of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def _run(writer, checkpoint: str, timeout_s: int | None = None) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception():
        raise q.exception()


# ---------------------------------------------------------------- daily spend

def run_daily_spend(spark: SparkSession, source_dir: str, checkpoint: str, sink: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch, spend is summed per sender and day and the partial
    sums are stored by batch id; the final table adds the partials. A row
    counts in its own day however late it arrives."""
    ledger = read_stream(spark, source_dir, "ledger_txns", files_per_trigger)
    spent = F.sum(F.coalesce("amount_kzt", F.lit(Decimal("0.00"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where("from_account_id is not null") \
             .groupBy("from_account_id", F.to_date("created_at").alias("day")) \
             .agg(spent.cast("decimal(28,2)").alias("spent_kzt"), F.count(F.lit(1)).alias("n_txns")) \
             .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    _run(ledger.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(sink).groupBy("from_account_id", "day").agg(
        F.sum("spent_kzt").cast("decimal(28,2)").alias("spent_kzt"), F.sum("n_txns").alias("n_txns"))


def stream_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender account's spend per calendar day, maintained as a stream
    over the ledger with checkpointed state; returns the final day totals."""
    from relata.session import new_output_dir
    root = new_output_dir(spark, "stream_daily_spend")
    return run_daily_spend(spark, tables_dir, f"{root}/checkpoint", f"{root}/updates")


# ---------------------------------------------------------------- alerts

SUSPICIOUS_KZT = Decimal("5000000.00")


def run_suspicious_alerts(spark: SparkSession, source_dir: str, checkpoint: str, sink: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    ledger = read_stream(spark, source_dir, "ledger_txns", files_per_trigger)
    alerts = ledger.filter(F.col("amount_kzt") > F.lit(SUSPICIOUS_KZT)).select(
        "transaction_id", "from_account_id", "to_account_id", "amount_kzt", "created_at")
    _run(alerts.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


def stream_suspicious_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per ledger row above 5,000,000 KZT, appended exactly once
    to an alerts table as the ledger streams in."""
    from relata.session import new_output_dir
    root = new_output_dir(spark, "stream_alerts")
    return run_suspicious_alerts(spark, tables_dir, f"{root}/checkpoint", f"{root}/alerts")


# ---------------------------------------------------------------- audit counts

def run_audit_action_counts(spark: SparkSession, source_dir: str, checkpoint: str, sink: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch, rows are counted per (hour, action, actor) and the
    partial counts stored by batch id. The final table adds the partials;
    distinct actors are exact because actors stay a grouping key until the
    last step. Late rows land in their own hour whenever they arrive."""
    audit = read_stream(spark, source_dir, "audit_entries", files_per_trigger)
    partial = audit.select(F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("hour"),
                           "action", "changed_by")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour", "action", "changed_by").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    _run(partial.writeStream.foreachBatch(write), checkpoint)
    parts = spark.read.parquet(sink).groupBy("hour", "action", "changed_by").agg(F.sum("n").alias("n"))
    return parts.groupBy("hour", "action").agg(
        F.sum("n").cast("bigint").alias("n"), F.count("changed_by").alias("n_actors"))


def stream_audit_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit actions per clock hour with distinct actors, as the audit log
    streams in; late rows count in their own hour."""
    from relata.session import new_output_dir
    root = new_output_dir(spark, "stream_audit_counts")
    return run_audit_action_counts(spark, tables_dir, f"{root}/checkpoint", f"{root}/partials")


# ---------------------------------------------------------------- transfers

def run_transfer_stream(spark: SparkSession, source_dir: str, tables_dir: str, checkpoint: str,
                        state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Decide transfer requests per micro-batch, from the balances and daily
    totals that the batch before left.

    Spark's keyed state store remembers the requests seen, so a retry that
    comes in a later batch is dropped without reading earlier outcomes: a
    batch costs the same however many came before it. A batch that is run
    again after a failure finds itself committed and posts nothing twice."""
    from relata.plans.transfers import read_decided, run_transfers
    from relata.sources.tables import read_table
    t = {n: read_table(spark, tables_dir, n)
         for n in ["bank_accounts", "bank_customers", "fx_rates", "ledger_txns"]}
    requests = read_stream(spark, source_dir, "transfer_requests", files_per_trigger).dropDuplicates(["request_id"])

    def decide(batch: DataFrame, batch_id: int) -> None:
        run_transfers(batch, t["bank_accounts"], t["bank_customers"], t["fx_rates"],
                      t["ledger_txns"], state_dir=state_dir, batch=batch_id)

    _run(requests.writeStream.foreachBatch(decide), checkpoint)
    decided = read_decided(spark, state_dir)
    return decided.select("request_id", "from_account_id", "to_account_id", "amount_kzt",
                          "outcome", "reason")


def stream_transfer_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer decisions made continuously as requests arrive, with
    checkpointed progress and stored outcomes as the decision state."""
    from relata.session import new_output_dir
    root = new_output_dir(spark, "stream_transfers")
    return run_transfer_stream(spark, tables_dir, tables_dir, f"{root}/checkpoint", f"{root}/state")


# Batch statements of what the streams converge to, in DuckDB's dialect.
STREAM_DAILY_SPEND_SQL = """
SELECT from_account_id, CAST(created_at AS DATE) AS day,
       CAST(SUM(COALESCE(amount_kzt, 0)) AS DECIMAL(28,2)) AS spent_kzt, COUNT(*) AS n_txns
FROM ledger_txns WHERE from_account_id IS NOT NULL GROUP BY 1, 2
"""

STREAM_SUSPICIOUS_ALERTS_SQL = """
SELECT transaction_id, from_account_id, to_account_id, amount_kzt, created_at FROM ledger_txns
WHERE amount_kzt > 5000000.00
"""

STREAM_AUDIT_ACTION_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS hour, action, COUNT(*) AS n, COUNT(DISTINCT changed_by) AS n_actors
FROM audit_entries GROUP BY 1, 2
"""
