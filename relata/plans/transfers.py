"""Transfer requests: ingest with quarantine, then decide every request in
order per sender and post accepted ones to balances, ledger and audit log.

Decision rules, first failure wins: 'amount must be positive', 'unknown
sender', 'customer inactive', 'unknown receiver', 'no rate', 'daily limit
exceeded', 'insufficient funds'. The first five look at one request alone and
are column expressions over joined lookups. The last two depend on the
sender's earlier accepted requests. Up to a sender's first refusal nothing was
refused, so running sums decide, and one sender's requests may take many
tasks; only the requests from there on are decided one by one. Money received
in the same run is not spendable until the next run, so senders are
independent of each other.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions.money import convert, rates_into, with_rate
from relata.operators.fold import ordered_fold
from relata.sources import reads

REQUEST_PROBLEMS = ["missing account", "missing amount", "amount must be positive",
                    "missing currency", "currency too long"]


# ---------------------------------------------------------------- ingest

def conform_requests(transfer_requests: DataFrame) -> DataFrame:
    """One row per request_id with defaults applied and the first failing
    ingest rule as ``problem``; ``valid`` when none fails."""
    reqs = transfer_requests.dropDuplicates(["request_id"]).withColumns({
        "currency": F.rtrim(F.col("currency")),
        "description": F.coalesce(F.col("description"), F.lit("transfer")),
    })
    problem = (F.when(F.col("from_account").isNull() | F.col("to_account").isNull(), "missing account")
               .when(F.col("amount").isNull(), "missing amount")
               .when(F.col("amount") <= 0, "amount must be positive")
               .when(F.col("currency").isNull(), "missing currency")
               .when(F.length("currency") > 3, "currency too long"))
    return reqs.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull()) \
               .select("request_id", "requested_at", "from_account", "to_account", "amount",
                       "currency", "description", "changed_by", "ip", "valid", "problem")


@reads
def ingest_transfer_requests(transfer_requests: DataFrame) -> DataFrame:
    """Load raw requests (read under the declared schema), keep each request
    once, apply defaults, and write valid and quarantined rows to separate
    tables. Rerunning over the same input writes the same rows."""
    from relata.operators.storage import commit_table_set
    conformed = conform_requests(transfer_requests)
    stored = commit_table_set(transfer_requests.sparkSession, {
        "requests": conformed.filter(F.col("valid")).drop("valid", "problem"),
        "quarantine": conformed.filter(~F.col("valid")).drop("valid"),
    }, "ingest_requests")
    valid = stored["requests"].withColumn("valid", F.lit(True)) \
                              .withColumn("problem", F.lit(None).cast("string"))
    return valid.unionByName(stored["quarantine"].withColumn("valid", F.lit(False)))


INGEST_TRANSFER_REQUESTS_SQL = """
SELECT request_id, requested_at, from_account, to_account, amount, rtrim(currency) AS currency,
       COALESCE(description, 'transfer') AS description, changed_by, ip,
       problem IS NULL AS valid, problem
FROM (SELECT *, CASE WHEN from_account IS NULL OR to_account IS NULL THEN 'missing account'
                     WHEN amount IS NULL THEN 'missing amount'
                     WHEN amount <= 0 THEN 'amount must be positive'
                     WHEN currency IS NULL THEN 'missing currency'
                     WHEN length(rtrim(currency)) > 3 THEN 'currency too long' END AS problem
      FROM (SELECT DISTINCT * FROM transfer_requests))
"""


# ---------------------------------------------------------------- decisions

def resolve_requests(requests: DataFrame, bank_accounts: DataFrame, bank_customers: DataFrame,
                     fx_rates: DataFrame) -> DataFrame:
    """Distinct requests with sender, receiver, rates, limit and available
    funds looked up, and the first failing single-request rule as
    ``pre_reason``."""
    from relata.plans.payroll import accounts_by_number
    to_kzt = rates_into(fx_rates)
    # The lowest account of each number, with all that is asked about a sender.
    lowest = F.min(F.struct("account_id", "customer_id", "currency", "balance"))
    senders = bank_accounts.groupBy(F.col("account_number").alias("from_account")).agg(lowest.alias("_s")).select(
        "from_account", F.col("_s.account_id").alias("from_account_id"), "_s.customer_id",
        F.col("_s.currency").alias("acct_currency"), "_s.balance")
    customers = bank_customers.select("customer_id", F.col("status").alias("customer_status"),
                                      "daily_limit_kzt", F.lit(True).alias("_customer_found"))
    senders = with_rate(senders.join(customers, "customer_id", "left"), "acct_currency", to_kzt, "acct_rate")
    receivers = accounts_by_number(bank_accounts, active_only=True).select(
        F.col("account_number").alias("to_account"), F.col("account_id").alias("to_account_id"))
    j = requests.dropDuplicates(["request_id"]).join(senders, "from_account", "left").join(receivers, "to_account", "left")
    j = with_rate(j, "currency", to_kzt, "rate")
    reason = (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "amount must be positive")
              .when(F.col("from_account_id").isNull(), "unknown sender")
              .when(F.col("_customer_found").isNull() | ~F.coalesce(
                  F.col("customer_status") == "active", F.lit(False)), "customer inactive")
              .when(F.col("to_account_id").isNull(), "unknown receiver")
              .when(F.col("rate").isNull(), "no rate"))
    return j.select(
        "request_id", "requested_at", "from_account_id", "to_account_id", "amount", "currency",
        "description", "changed_by", "ip", "rate",
        convert("amount", "rate").alias("kzt_exact"),
        F.to_date("requested_at").alias("day"), "daily_limit_kzt",
        convert("balance", "acct_rate").alias("available_kzt"), reason.alias("pre_reason"))


def _limit_and_funds(state, row):
    """One step of the per-sender fold over (day, spent today, accepted),
    which starts from what was accepted before the sender's first refusal."""
    if state is None:
        state = {"day": row["day"], "today": row["day_before"], "accepted": row["all_before"]}
    if row["day"] != state["day"]:
        state["day"], state["today"] = row["day"], Decimal(0)
    amt = row["kzt_exact"]
    limit = row["daily_limit_kzt"]
    available = row["available_kzt"]
    if limit is not None and row["prior_spend"] + state["today"] + amt > limit:
        reason = "daily limit exceeded"
    elif available is None or available - state["accepted"] < amt:
        reason = "insufficient funds"
    else:
        reason = None
        state["today"] += amt
        state["accepted"] += amt
    return state, {"request_id": row["request_id"], "fold_reason": reason}


def sums_before(candidates: DataFrame) -> DataFrame:
    """Add to each candidate its place ``line`` among its sender's requests and
    what these ask for before it: in all (``all_before``) and that day
    (``day_before``). A sender's requests may be split over many tasks."""
    from relata.operators.ids import running_totals
    money = "decimal(38,8)"
    total = running_totals(candidates, ["from_account_id"], [F.col("requested_at"), F.col("request_id")], "kzt_exact",
                           "line", "_total")
    summed = total.withColumn("all_before", (F.col("_total") - F.col("kzt_exact")).cast(money)).drop("_total")
    days = summed.groupBy("from_account_id", "day").agg(F.min("all_before").alias("_earlier_days"))
    return summed.join(days, ["from_account_id", "day"]) \
                 .withColumn("day_before", (F.col("all_before") - F.col("_earlier_days")).cast(money)).drop("_earlier_days")


def from_first_refusal(summed: DataFrame) -> DataFrame:
    """The candidates from each sender's first refusal on; all others are
    accepted."""
    asked = F.col("kzt_exact")
    refused = (F.coalesce(F.col("prior_spend") + F.col("day_before") + asked > F.col("daily_limit_kzt"), F.lit(False))
               | F.coalesce(F.col("available_kzt") - F.col("all_before") < asked, F.lit(True)))
    first = summed.filter(refused).groupBy("from_account_id").agg(F.min("line").alias("_first"))
    return summed.join(first, "from_account_id").filter(F.col("line") >= F.col("_first")).drop("_first", "line")


def decide_transfers(resolved: DataFrame, ledger_txns: DataFrame,
                     sender_days: DataFrame | None = None) -> DataFrame:
    """Outcome per resolved request. ``sender_days`` holds what earlier runs
    accepted (``from_account_id, day, accepted_kzt``), which counts towards
    the daily limit. It has left the balances already, from which
    ``resolved`` takes the available funds."""
    from relata.plans.ledger import daily_sender_spend
    money = "decimal(38,8)"
    spend = daily_sender_spend(ledger_txns).select("from_account_id", "day", F.col("spent_kzt").cast(money).alias("_spent"))
    if sender_days is not None:
        spend = spend.unionByName(sender_days.withColumnRenamed("accepted_kzt", "_spent"))
    spend = spend.groupBy("from_account_id", "day").agg(F.sum("_spent").cast(money).alias("_spent"))
    candidates = resolved.filter(F.col("pre_reason").isNull()).join(spend, ["from_account_id", "day"], "left").select(
        "from_account_id", "requested_at", "request_id", "day", F.col("kzt_exact").cast(money).alias("kzt_exact"),
        "daily_limit_kzt", "available_kzt",
        F.coalesce(F.col("_spent"), F.lit(0).cast(money)).alias("prior_spend"))
    folded = ordered_fold(from_first_refusal(sums_before(candidates)), "from_account_id", ["requested_at", "request_id"],
                          _limit_and_funds, "request_id bigint, fold_reason string")
    out = resolved.join(folded, "request_id", "left")
    reason = F.coalesce(F.col("pre_reason"), F.col("fold_reason"))
    return out.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "completed").otherwise("rejected")) \
        .withColumn("amount_kzt", F.round(F.col("kzt_exact"), 2).cast("decimal(18,2)")) \
        .drop("pre_reason", "fold_reason")


def transfer_postings(outcomes: DataFrame, bank_accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Debit senders and credit receivers by the accepted KZT amounts, each
    leg converted to its account's currency."""
    from relata.plans.ledger import posting_legs
    done = outcomes.filter(F.col("outcome") == "completed")
    legs = done.select(F.col("from_account_id").alias("account_id"),
                       (-F.col("amount_kzt")).alias("signed_kzt")).unionByName(
        done.select(F.col("to_account_id").alias("account_id"),
                    F.col("amount_kzt").alias("signed_kzt")))
    return posting_legs(legs, bank_accounts, fx_rates)


def transfer_ledger_rows(outcomes: DataFrame) -> DataFrame:
    done = outcomes.filter(F.col("outcome") == "completed")
    return done.select(
        "transaction_id", "from_account_id", "to_account_id", "amount", "currency",
        F.col("rate").alias("exchange_rate"), "amount_kzt", F.lit("transfer").alias("type"),
        F.lit("completed").alias("status"), F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("completed_at"), "description")


class RunState(NamedTuple):
    """What a run needs to know of the runs before it, however many they
    were: the balances they left, what they accepted by sender and day, and
    the last ids that they gave out."""

    accounts: DataFrame
    sender_days: DataFrame | None
    transaction_id: int
    log_id: int


def first_state(bank_accounts: DataFrame, ledger_txns: DataFrame, audit_entries: DataFrame | None = None) -> RunState:
    """The state before any run."""
    top = ledger_txns.agg(F.max("transaction_id")).first()[0] or 0
    log = audit_entries.agg(F.max("log_id")).first()[0] or 0 if audit_entries is not None else 0
    return RunState(bank_accounts, None, top, log)


def _stored_state(spark, run: str, first: RunState) -> RunState:
    """The state that a committed run left. The given ledger may have grown
    since, so ids go on from the higher one."""
    read = lambda table: spark.read.parquet(f"{run}/posting/{table}")
    last = read("last_ids").first()
    return RunState(read("bank_accounts"), read("sender_days"), max(last["transaction_id"], first.transaction_id), last["log_id"])


def decide_and_store(requests: DataFrame, state: RunState, bank_customers: DataFrame, fx_rates: DataFrame,
                     ledger_txns: DataFrame, run_dir: str) -> DataFrame:
    """Decide requests and store their outcomes once below ``run_dir``, with
    new transaction ids for completed ones. Funds are those that the last run
    left, so money received in earlier runs can be spent."""
    from relata.operators.ids import assign_serial
    from relata.operators.storage import materialize, write_table
    # Both are stored once in the shared folder, as later steps read them repeatedly.
    resolved = materialize(resolve_requests(requests, state.accounts, bank_customers, fx_rates), "resolved_requests")
    decided = materialize(decide_transfers(resolved, ledger_txns, state.sender_days), "transfer_decisions")
    done = assign_serial(decided.filter(F.col("outcome") == "completed"),
                         ["requested_at", "request_id"], "transaction_id", state.transaction_id)
    numbered = done.unionByName(decided.filter(F.col("outcome") != "completed")
                                .withColumn("transaction_id", F.lit(None).cast("bigint")))
    return write_table(numbered, f"{run_dir}/outcomes")


def run_transfers(transfer_requests: DataFrame, bank_accounts: DataFrame,
                  bank_customers: DataFrame, fx_rates: DataFrame, ledger_txns: DataFrame,
                  audit_entries: DataFrame | None = None, state_dir: str | None = None,
                  batch: int | None = None) -> DataFrame:
    """Decide the undecided requests and post them.

    Outcomes are stored once per run below ``state_dir``; balances, ledger
    rows and audit rows are derived from them. The manifest of these tables,
    written last, commits outcomes and postings at once: a run that stopped
    before it never happened. A later run skips requests already decided,
    counts their accepted amounts towards the daily limits, decides from and
    posts to the balances that the last run left, and numbers audit rows after
    the last run's (or after ``audit_entries``, or from 1).

    ``batch`` is for streams, which number their batches from 0 and pass each
    request once: a batch that is committed already is not decided again, and
    any other reads the state of the batch before it, but no earlier outcome.
    """
    from relata.operators.storage import commit_table_set
    from relata.plans.audit import number_audit_rows, transfer_audit_rows
    from relata.plans.ledger import apply_postings
    from relata.session import new_output_dir

    spark = transfer_requests.sparkSession
    state_dir = state_dir or new_output_dir(spark, "transfers")
    if batch is not None and (done := _committed_runs(spark, state_dir, batch)):
        return spark.read.parquet(f"{done[0]}/outcomes")
    state, before = first_state(bank_accounts, ledger_txns, audit_entries), []
    if batch is None or batch > 0:
        before = _committed_runs(spark, state_dir, None if batch is None else batch - 1)
    if before:
        state = _stored_state(spark, before[-1], state)
        if batch is None:
            decided = spark.read.parquet(*[f"{r}/outcomes" for r in before]).select("request_id")
            transfer_requests = transfer_requests.join(decided, "request_id", "left_anti")

    run_dir = f"{state_dir}/run-{_run_label(batch)}"
    outcomes = decide_and_store(transfer_requests, state, bank_customers, fx_rates, ledger_txns, run_dir)
    completed, total = outcomes.agg(F.count("transaction_id"), F.count(F.lit(1))).first()
    posted = apply_postings(state.accounts, transfer_postings(outcomes, bank_accounts, fx_rates))
    spent = outcomes.filter(F.col("outcome") == "completed").select("from_account_id", "day", F.col("kzt_exact").alias("accepted_kzt"))
    if state.sender_days is not None:
        spent = spent.unionByName(state.sender_days)
    last_log = spark.createDataFrame([(state.log_id,)], "log_id bigint")
    commit_table_set(spark, {
        "bank_accounts": posted.withColumn("balance", F.col("new_balance")).select(*bank_accounts.columns),
        "ledger_txns": transfer_ledger_rows(outcomes),
        "audit_entries": number_audit_rows(transfer_audit_rows(outcomes), last_log),
        "sender_days": spent.groupBy("from_account_id", "day").agg(F.sum("accepted_kzt").cast("decimal(38,8)").alias("accepted_kzt")),
        "last_ids": spark.createDataFrame([(state.transaction_id + completed, state.log_id + total)],
                                          "transaction_id bigint, log_id bigint"),
    }, "transfer_posting", f"{run_dir}/posting")
    return outcomes


def _run_label(batch: int | None = None) -> str:
    """A new name for a run; a batch that failed may have left one behind."""
    import uuid
    place = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}" if batch is None else f"{batch:012d}"
    return f"{place}-{uuid.uuid4().hex[:8]}"


def _committed_runs(spark, state_dir: str, batch: int | None = None) -> list[str]:
    """Folders of the committed runs below ``state_dir``, oldest first, or of
    one ``batch`` only."""
    from pyspark.errors import AnalysisException
    try:
        manifests = spark.read.schema("table_name string, path string") \
                         .json(f"{state_dir}/run-{'' if batch is None else f'{batch:012d}-'}*/posting/_manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    paths = manifests.filter("table_name = 'ledger_txns'").collect()
    return sorted(r.path.removesuffix("/posting/ledger_txns") for r in paths)


def read_decided(spark, state_dir: str) -> DataFrame | None:
    """Outcomes of every committed run below ``state_dir``, or None."""
    runs = _committed_runs(spark, state_dir)
    return spark.read.parquet(*[f"{r}/outcomes" for r in runs]) if runs else None


@reads
def process_transfers(transfer_requests: DataFrame, bank_accounts: DataFrame,
                      bank_customers: DataFrame, fx_rates: DataFrame,
                      ledger_txns: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Decide every distinct transfer request in order per sender and post
    the accepted ones; returns one outcome row per request. With a
    ``state_dir``, requests decided by earlier runs there are skipped."""
    outcomes = run_transfers(transfer_requests, bank_accounts, bank_customers, fx_rates, ledger_txns,
                             state_dir=state_dir)
    return outcomes.select("request_id", "from_account_id", "to_account_id", "amount_kzt",
                           "outcome", "reason")


@reads
def audit_transfer_outcomes(transfer_requests: DataFrame, payroll_batches: DataFrame,
                            bank_accounts: DataFrame, bank_customers: DataFrame,
                            fx_rates: DataFrame, ledger_txns: DataFrame,
                            as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """The audit trail of one run of transfer and payroll decisions: one row
    per outcome in the audit_entries layout, with actor, address and JSON
    payload ('transfer_completed' with the amount, 'transfer_failed' with
    the reason, 'paid' and 'employee_not_found' with the payroll item)."""
    from relata.operators.storage import write_table
    from relata.plans.audit import number_audit_rows, payroll_audit_rows, transfer_audit_rows
    from relata.plans.payroll import decide_payroll
    from relata.session import new_output_dir
    spark = transfer_requests.sparkSession
    outcomes = decide_and_store(transfer_requests, first_state(bank_accounts, ledger_txns), bank_customers, fx_rates,
                                ledger_txns, new_output_dir(spark, "transfer_audit"))
    items = write_table(decide_payroll(payroll_batches, bank_customers, bank_accounts)
                        .withColumn("decided_at", F.lit(as_of).cast("timestamp_ntz")),
                        new_output_dir(spark, "payroll_outcomes"))
    return number_audit_rows(transfer_audit_rows(outcomes).unionByName(payroll_audit_rows(items)))


@reads
def transfer_requests_late_arrivals(transfer_requests: DataFrame) -> DataFrame:
    """Requests whose ``requested_at`` is earlier than that of some request
    with a smaller id from the same sending account, with the latest such
    earlier-id time. Decisions follow (requested_at, request_id), so these
    are the requests the fold puts before ones that were numbered first;
    their count sizes how much reordering the load absorbs. Each request
    counts once; a NULL sender is one group. The running maximum is taken
    over range partitions, so a sender holding a large share of all
    requests is split over many tasks."""
    from relata.operators.ids import value_before
    reqs = transfer_requests.select("request_id", "from_account", "requested_at") \
                            .dropDuplicates(["request_id"])
    with_prior = value_before(reqs, ["from_account"], "request_id", "requested_at",
                              "latest_earlier_at", "max")
    return with_prior.filter(F.col("latest_earlier_at") > F.col("requested_at")) \
                     .select("request_id", "from_account", "requested_at", "latest_earlier_at")


TRANSFER_REQUESTS_LATE_ARRIVALS_SQL = """
SELECT request_id, from_account, requested_at, latest_earlier_at
FROM (SELECT request_id, from_account, requested_at,
             MAX(requested_at) OVER (PARTITION BY from_account ORDER BY request_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_at
      FROM (SELECT DISTINCT request_id, from_account, requested_at FROM transfer_requests))
WHERE latest_earlier_at > requested_at
"""
