"""Ledger reports, currency valuation, posting and data-quality checks over
customers, accounts, rates and ledger rows.

The ledger is the large table; it is always reduced (filtered, grouped per
account or day with partial aggregation) before it meets another table.
Account 1 sends about a tenth of all rows, so per-account work is done by
hash aggregation (map-side combine) rather than by sorting an account's rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.functions import calendar_day
from relata.functions.money import (convert, latest_rates, rates_from, rates_into,
                                    register_functions, with_rate)
from relata.operators.constraints import (duplicate_key_rows, enforce, foreign_key_violations,
                                          in_list_violations, union_violations)
from relata.operators.ids import assign_serial
from relata.operators.storage import commit_table_set, write_table, write_tables
from relata.session import new_output_dir
from relata.sources import reads
from relata.sources.specs import CUSTOMER_STATUSES

SUSPICIOUS_KZT = Decimal("5000000.00")

# Latest rate per exact pair in DuckDB: newest valid_from, then highest rate_id.
_LATEST_SQL = """(SELECT from_currency, to_currency, rate_id, rate, valid_from FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY from_currency, to_currency
                               ORDER BY valid_from DESC, rate_id DESC) AS rn FROM fx_rates) WHERE rn = 1)"""


@reads
def latest_rate(fx_rates: DataFrame) -> DataFrame:
    """The current rate of every currency pair present."""
    return latest_rates(fx_rates)


LATEST_RATE_SQL = f"SELECT * FROM {_LATEST_SQL}"


@reads
def convert_ledger_to_kzt(ledger_txns: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every ledger row valued in KZT at its currency's latest rate (exact,
    unrounded). Also registers ``rate_to_kzt`` / ``to_kzt`` as SQL functions."""
    register_functions(fx_rates)
    rated = with_rate(ledger_txns.select("transaction_id", "currency", "amount"), "currency",
                      rates_into(fx_rates), "rate_to_kzt")
    return rated.select("transaction_id", "currency", "amount", "rate_to_kzt",
                        convert("amount", "rate_to_kzt").alias("kzt_value"))


CONVERT_LEDGER_TO_KZT_SQL = f"""
WITH r AS (SELECT from_currency AS currency, rate FROM {_LATEST_SQL} WHERE to_currency = 'KZT')
SELECT l.transaction_id, l.currency, l.amount,
       CAST(CASE WHEN l.currency = 'KZT' THEN 1 ELSE r.rate END AS DECIMAL(18,6)) AS rate_to_kzt,
       CAST(l.amount * CAST(CASE WHEN l.currency = 'KZT' THEN 1 ELSE r.rate END AS DECIMAL(18,6))
            AS DECIMAL(37,8)) AS kzt_value
FROM ledger_txns l LEFT JOIN r ON r.currency = l.currency
"""


@reads
def customer_balance_summary(bank_customers: DataFrame, bank_accounts: DataFrame,
                             fx_rates: DataFrame) -> DataFrame:
    """Each account of a known customer with its balance in KZT and the
    customer's KZT total (NULL values skipped). The total is a partially
    aggregated grouped sum joined back on customer_id, so a customer with
    very many accounts is not one window partition."""
    accts = with_rate(bank_accounts.select("account_id", "customer_id", "account_number",
                                           "currency", "balance"),
                      "currency", rates_into(fx_rates), "_rate")
    rows = accts.join(bank_customers.select("customer_id", "full_name", "iin"), "customer_id") \
                .withColumn("balance_kzt", convert("balance", "_rate"))
    totals = rows.groupBy("customer_id").agg(
        F.sum("balance_kzt").cast("decimal(38,8)").alias("total_kzt"))
    return rows.join(totals, "customer_id").select(
        "customer_id", "account_id", "full_name", "iin", "account_number", "currency", "balance",
        "balance_kzt", "total_kzt")


CUSTOMER_BALANCE_SUMMARY_SQL = f"""
WITH r AS (SELECT from_currency AS currency, rate FROM {_LATEST_SQL} WHERE to_currency = 'KZT'),
rows AS (
  SELECT a.customer_id, a.account_id, c.full_name, c.iin, a.account_number, a.currency, a.balance,
         CAST(a.balance * CAST(CASE WHEN a.currency = 'KZT' THEN 1 ELSE r.rate END AS DECIMAL(18,6))
              AS DECIMAL(37,8)) AS balance_kzt
  FROM bank_accounts a JOIN bank_customers c ON c.customer_id = a.customer_id
  LEFT JOIN r ON r.currency = a.currency)
SELECT *, CAST(SUM(balance_kzt) OVER (PARTITION BY customer_id) AS DECIMAL(38,8)) AS total_kzt FROM rows
"""


@reads
def daily_transaction_report(ledger_txns: DataFrame) -> DataFrame:
    """Completed rows per calendar day of created_at and type."""
    return (ledger_txns.filter(F.col("status") == "completed")
            .groupBy(calendar_day("created_at").alias("day"), "type")
            .agg(F.count(F.lit(1)).alias("ops"), F.sum("amount_kzt").alias("total_kzt"),
                 F.count("amount_kzt").alias("_n"))
            .select("day", "type", "ops", F.col("total_kzt").cast("decimal(28,2)"),
                    F.try_divide(F.col("total_kzt"), F.col("_n")).cast("double").alias("avg_kzt")))


DAILY_TRANSACTION_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS day, type, COUNT(*) AS ops,
       CAST(SUM(amount_kzt) AS DECIMAL(28,2)) AS total_kzt,
       CAST(SUM(amount_kzt) AS DOUBLE) / NULLIF(COUNT(amount_kzt), 0) AS avg_kzt
FROM ledger_txns WHERE status = 'completed' GROUP BY 1, 2
"""


@reads
def suspicious_activity(ledger_txns: DataFrame, threshold: Decimal = SUSPICIOUS_KZT) -> DataFrame:
    """Rows of any status above the KZT threshold, flagged high risk (the
    flag is the comparison itself). The filter reaches the Parquet scan."""
    over = F.col("amount_kzt") > F.lit(threshold)
    return ledger_txns.filter(over).select(
        "transaction_id", "from_account_id", "to_account_id", "amount_kzt", "created_at",
        over.alias("high_risk"))


SUSPICIOUS_ACTIVITY_SQL = """
SELECT transaction_id, from_account_id, to_account_id, amount_kzt, created_at,
       amount_kzt > 5000000 AS high_risk FROM ledger_txns WHERE amount_kzt > 5000000.00
"""


def daily_sender_spend(ledger_txns: DataFrame) -> DataFrame:
    """``from_account_id, day, spent_kzt, n_txns``: every status and type,
    NULL amounts as 0. Hash aggregation with map-side combine, so a hot
    sender is pre-summed in every task before the shuffle."""
    return (ledger_txns.filter(F.col("from_account_id").isNotNull())
            .groupBy("from_account_id", calendar_day("created_at").alias("day"))
            .agg(F.sum(F.coalesce(F.col("amount_kzt"), F.lit(Decimal("0.00"))))
                 .cast("decimal(28,2)").alias("spent_kzt"),
                 F.count(F.lit(1)).alias("n_txns")))


@reads
def sender_days_over_limit(ledger_txns: DataFrame, bank_accounts: DataFrame,
                           bank_customers: DataFrame) -> DataFrame:
    """Sender account-days whose spend exceeds the owning customer's daily
    limit (the limit applies to each account separately)."""
    limits = bank_accounts.select(F.col("account_id").alias("from_account_id"), "customer_id") \
        .join(bank_customers.filter(F.col("daily_limit_kzt").isNotNull())
              .select("customer_id", "daily_limit_kzt"), "customer_id")
    return (daily_sender_spend(ledger_txns).join(limits, "from_account_id")
            .filter(F.col("spent_kzt") > F.col("daily_limit_kzt"))
            .select("from_account_id", "day", "spent_kzt", "n_txns", "daily_limit_kzt"))


SENDER_DAYS_OVER_LIMIT_SQL = """
WITH s AS (SELECT from_account_id, CAST(created_at AS DATE) AS day,
                  CAST(SUM(COALESCE(amount_kzt, 0)) AS DECIMAL(28,2)) AS spent_kzt, COUNT(*) AS n_txns
           FROM ledger_txns WHERE from_account_id IS NOT NULL GROUP BY 1, 2)
SELECT s.from_account_id, s.day, s.spent_kzt, s.n_txns, c.daily_limit_kzt
FROM s JOIN bank_accounts a ON a.account_id = s.from_account_id
JOIN bank_customers c ON c.customer_id = a.customer_id
WHERE c.daily_limit_kzt IS NOT NULL AND s.spent_kzt > c.daily_limit_kzt
"""


def ledger_legs(ledger: DataFrame, amount: str = "amount_kzt") -> DataFrame:
    """Each ledger row as two signed legs: ``account_id, direction, amount``
    (``out`` for the sender, ``in`` for the receiver); NULL sides dropped."""
    legs = F.explode(F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.lit("out").alias("direction"),
                 F.col(amount).alias("amount")),
        F.struct(F.col("to_account_id").alias("account_id"), F.lit("in").alias("direction"),
                 F.col(amount).alias("amount"))))
    return ledger.select(legs.alias("leg")).select("leg.*").filter(F.col("account_id").isNotNull())


@reads
def account_net_flow(bank_accounts: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Completed KZT sent, received and net per account. Both sides of each
    row become legs and are summed in one grouped shuffle."""
    legs = ledger_legs(ledger_txns.filter(F.col("status") == "completed"))
    is_out = F.col("direction") == "out"
    zero = F.lit(Decimal("0.00"))
    per = legs.groupBy("account_id").agg(
        F.count_if(is_out).alias("n_out"), F.count_if(~is_out).alias("n_in"),
        F.sum(F.when(is_out, F.col("amount"))).alias("out_kzt"),
        F.sum(F.when(~is_out, F.col("amount"))).alias("in_kzt"))
    j = bank_accounts.select("account_id").join(per, "account_id", "left")
    out_kzt = F.coalesce(F.col("out_kzt"), zero).cast("decimal(28,2)")
    in_kzt = F.coalesce(F.col("in_kzt"), zero).cast("decimal(28,2)")
    return j.select("account_id",
                    F.coalesce(F.col("n_out"), F.lit(0)).cast("bigint").alias("n_out"),
                    F.coalesce(F.col("n_in"), F.lit(0)).cast("bigint").alias("n_in"),
                    out_kzt.alias("out_kzt"), in_kzt.alias("in_kzt"),
                    (in_kzt - out_kzt).cast("decimal(29,2)").alias("net_kzt"))


ACCOUNT_NET_FLOW_SQL = """
WITH c AS (SELECT * FROM ledger_txns WHERE status = 'completed'),
o AS (SELECT from_account_id AS account_id, COUNT(*) AS n, SUM(amount_kzt) AS s FROM c GROUP BY 1),
i AS (SELECT to_account_id AS account_id, COUNT(*) AS n, SUM(amount_kzt) AS s FROM c GROUP BY 1)
SELECT a.account_id, COALESCE(o.n, 0) AS n_out, COALESCE(i.n, 0) AS n_in,
       CAST(COALESCE(o.s, 0) AS DECIMAL(28,2)) AS out_kzt, CAST(COALESCE(i.s, 0) AS DECIMAL(28,2)) AS in_kzt,
       CAST(COALESCE(i.s, 0) - COALESCE(o.s, 0) AS DECIMAL(29,2)) AS net_kzt
FROM bank_accounts a LEFT JOIN o ON o.account_id = a.account_id LEFT JOIN i ON i.account_id = a.account_id
"""


def posting_legs(legs: DataFrame, bank_accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Signed KZT legs (``account_id, signed_kzt``) converted to each
    account's currency: unchanged for KZT, else KZT x the latest (KZT,
    currency) rate rounded half away from zero to cents. Legs with a NULL
    amount or no rate are kept unposted (``posted`` false)."""
    acct = bank_accounts.select("account_id", F.col("currency").alias("_acct_cur"))
    rated = with_rate(legs.join(acct, "account_id"), "_acct_cur", rates_from(fx_rates), "_r")
    amount = F.round(F.col("signed_kzt") * F.col("_r"), 2).cast("decimal(18,2)")
    return rated.select("account_id", amount.alias("posted_amount"),
                        amount.isNotNull().alias("posted"))


def apply_postings(bank_accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Accounts with ``old_balance``, ``new_balance``, ``posted_legs`` and
    ``unposted_legs``; accounts without legs keep their balance."""
    per = postings.groupBy("account_id").agg(
        F.sum(F.when(F.col("posted"), F.col("posted_amount"))).alias("_delta"),
        F.count_if(F.col("posted")).alias("posted_legs"),
        F.count_if(~F.col("posted")).alias("unposted_legs"))
    j = bank_accounts.join(per, "account_id", "left")
    new = (F.col("balance") + F.coalesce(F.col("_delta"), F.lit(Decimal("0.00")))).cast("decimal(18,2)")
    return j.select(*[c for c in bank_accounts.columns],
                    F.col("balance").alias("old_balance"), new.alias("new_balance"),
                    F.coalesce(F.col("posted_legs"), F.lit(0)).cast("bigint").alias("posted_legs"),
                    F.coalesce(F.col("unposted_legs"), F.lit(0)).cast("bigint").alias("unposted_legs"))


@reads
def post_balances(bank_accounts: DataFrame, ledger_txns: DataFrame, fx_rates: DataFrame,
                  day: str = "2024-03-31") -> DataFrame:
    """End-of-day posting of one day's completed rows (by completed_at) as a
    keyed bulk update of balances, each leg in its account's currency. The
    new accounts table is written under a new location; the old stays."""
    d = dt.date.fromisoformat(day)
    start = F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)).cast("timestamp_ntz")
    rows = ledger_txns.filter((F.col("status") == "completed") & (F.col("completed_at") >= start)
                              & (F.col("completed_at") < end))
    legs = ledger_legs(rows).select(
        "account_id", F.when(F.col("direction") == "out", -F.col("amount"))
                       .otherwise(F.col("amount")).alias("signed_kzt"))
    posted = apply_postings(bank_accounts, posting_legs(legs, bank_accounts, fx_rates))
    # The postings are stored first, and the new balances come from them.
    root = new_output_dir(bank_accounts.sparkSession, "post_balances")
    postings = write_table(posted.select("account_id", "old_balance", "new_balance", "posted_legs",
                                         "unposted_legs"), f"{root}/postings")
    balances = postings.select("account_id", F.col("new_balance").alias("_new"))
    accounts = bank_accounts.join(balances, "account_id").withColumn("balance", F.col("_new"))
    commit_table_set(bank_accounts.sparkSession, {"bank_accounts": accounts.select(*bank_accounts.columns)},
                     "post_balances", root, {"postings": postings})
    return postings


POST_BALANCES_SQL = f"""
WITH rows AS (SELECT * FROM ledger_txns WHERE status = 'completed'
              AND CAST(completed_at AS DATE) = DATE '2024-03-31'),
legs AS (SELECT from_account_id AS account_id, -amount_kzt AS kzt FROM rows WHERE from_account_id IS NOT NULL
         UNION ALL SELECT to_account_id, amount_kzt FROM rows WHERE to_account_id IS NOT NULL),
r AS (SELECT to_currency AS currency, rate FROM {_LATEST_SQL} WHERE from_currency = 'KZT'),
conv AS (SELECT l.account_id,
           CASE WHEN a.currency = 'KZT' THEN l.kzt ELSE ROUND(l.kzt * r.rate, 2) END AS amt
         FROM legs l JOIN bank_accounts a ON a.account_id = l.account_id LEFT JOIN r ON r.currency = a.currency),
per AS (SELECT account_id, SUM(amt) AS delta, COUNT(amt) AS posted, COUNT(*) - COUNT(amt) AS unposted
        FROM conv GROUP BY 1)
SELECT a.account_id, a.balance AS old_balance,
       CAST(a.balance + COALESCE(per.delta, 0) AS DECIMAL(18,2)) AS new_balance,
       COALESCE(per.posted, 0) AS posted_legs, COALESCE(per.unposted, 0) AS unposted_legs
FROM bank_accounts a LEFT JOIN per ON per.account_id = a.account_id
"""


# ---------------------------------------------------------------- estimates

@reads
def approx_daily_distinct_senders(ledger_txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per day (relative standard
    deviation ``rsd``), beside the exact row count."""
    return (ledger_txns.filter(F.col("from_account_id").isNotNull())
            .groupBy(calendar_day("created_at").alias("day"))
            .agg(F.approx_count_distinct("from_account_id", rsd).cast("double").alias("senders_est"),
                 F.count(F.lit(1)).alias("n_rows")))


@reads
def approx_amount_quantiles(ledger_txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of completed KZT amounts per type
    from a mergeable quantile sketch (rank error about n / accuracy)."""
    q = F.percentile_approx("amount_kzt", [0.5, 0.9, 0.99], accuracy)
    per = (ledger_txns.filter((F.col("status") == "completed") & F.col("amount_kzt").isNotNull())
           .groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return per.select("type", "n", *[F.col("_q")[i].cast("double").alias(name)
                                     for i, name in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- checks

@reads
def check_iin_unique(bank_customers: DataFrame) -> DataFrame:
    """Customers whose national id (exact text) is shared with another row."""
    return duplicate_key_rows(bank_customers, ["iin"], "customer_id") \
        .select("customer_id", "iin", "n_sharing")


CHECK_IIN_UNIQUE_SQL = """
SELECT customer_id, iin, COUNT(*) OVER (PARTITION BY iin) AS n_sharing FROM bank_customers
WHERE iin IS NOT NULL QUALIFY COUNT(*) OVER (PARTITION BY iin) > 1
"""


@reads
def check_rate_period_unique(fx_rates: DataFrame) -> DataFrame:
    """Rate rows sharing (from_currency, to_currency, valid_from)."""
    return duplicate_key_rows(fx_rates, ["from_currency", "to_currency", "valid_from"], "rate_id") \
        .select("rate_id", "from_currency", "to_currency", "valid_from", "n_sharing")


CHECK_RATE_PERIOD_UNIQUE_SQL = """
SELECT rate_id, from_currency, to_currency, valid_from,
       COUNT(*) OVER (PARTITION BY from_currency, to_currency, valid_from) AS n_sharing
FROM fx_rates WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL AND valid_from IS NOT NULL
QUALIFY COUNT(*) OVER (PARTITION BY from_currency, to_currency, valid_from) > 1
"""


@reads
def check_account_foreign_keys(bank_customers: DataFrame, bank_accounts: DataFrame,
                               ledger_txns: DataFrame) -> DataFrame:
    """Account and ledger references to missing customers or accounts."""
    return union_violations([
        foreign_key_violations(bank_accounts, "bank_accounts", "customer_id", bank_customers,
                               "customer_id", "account_id"),
        foreign_key_violations(ledger_txns, "ledger_txns", "from_account_id", bank_accounts,
                               "account_id", "transaction_id"),
        foreign_key_violations(ledger_txns, "ledger_txns", "to_account_id", bank_accounts,
                               "account_id", "transaction_id"),
    ])


CHECK_ACCOUNT_FOREIGN_KEYS_SQL = """
SELECT 'bank_accounts' AS child_table, 'customer_id' AS child_column, account_id AS row_id,
       customer_id AS missing_key FROM bank_accounts c
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'ledger_txns', 'from_account_id', transaction_id, from_account_id FROM ledger_txns c
WHERE from_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts p WHERE p.account_id = c.from_account_id)
UNION ALL
SELECT 'ledger_txns', 'to_account_id', transaction_id, to_account_id FROM ledger_txns c
WHERE to_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts p WHERE p.account_id = c.to_account_id)
"""



@reads
def check_customer_status(bank_customers: DataFrame) -> DataFrame:
    """Customers whose status is outside the allowed list; NULL passes."""
    return in_list_violations(bank_customers, "status", CUSTOMER_STATUSES, "customer_id")


CHECK_CUSTOMER_STATUS_SQL = """
SELECT customer_id, status FROM bank_customers WHERE NOT (status IN ('active', 'blocked', 'frozen'))
"""


def ledger_schema_violations(bank_customers: DataFrame, bank_accounts: DataFrame,
                             fx_rates: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Every declared constraint of the ledger schema, one row per violating
    row and constraint (see :func:`relata.sources.specs.ledger_specs`)."""
    from relata.operators.tables import validate_tables
    from relata.sources.specs import ledger_specs
    tables = {"bank_customers": bank_customers, "bank_accounts": bank_accounts,
              "fx_rates": fx_rates, "ledger_txns": ledger_txns}
    return validate_tables(tables, ledger_specs())


@reads
def validate_ledger_tables(bank_customers: DataFrame, bank_accounts: DataFrame,
                           fx_rates: DataFrame, ledger_txns: DataFrame,
                           mode: str = "report") -> DataFrame:
    """Constraint report over the ledger schema. ``report`` returns the
    violations; ``strict`` fails the run when any exists."""
    return enforce(ledger_schema_violations(bank_customers, bank_accounts, fx_rates, ledger_txns),
                   mode)


VALIDATE_LEDGER_TABLES_SQL = """
SELECT 'bank_customers' AS table_name, 'customer_id_primary_key' AS constraint_name, 'primary_key' AS kind,
       CAST(customer_id AS VARCHAR) AS row_key FROM bank_customers
WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM bank_customers GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'bank_customers', 'iin_not_null', 'not_null', CAST(customer_id AS VARCHAR) FROM bank_customers WHERE iin IS NULL
UNION ALL SELECT 'bank_customers', 'full_name_not_null', 'not_null', CAST(customer_id AS VARCHAR) FROM bank_customers WHERE full_name IS NULL
UNION ALL SELECT 'bank_customers', 'iin_unique', 'unique', CAST(customer_id AS VARCHAR) FROM bank_customers
  WHERE iin IN (SELECT iin FROM bank_customers WHERE iin IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'bank_customers', 'iin_length', 'length', CAST(customer_id AS VARCHAR) FROM bank_customers
  WHERE length(rtrim(iin)) > 12
UNION ALL SELECT 'bank_accounts', 'account_id_primary_key', 'primary_key', CAST(account_id AS VARCHAR) FROM bank_accounts
  WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM bank_accounts GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'bank_accounts', 'customer_id_not_null', 'not_null', CAST(account_id AS VARCHAR) FROM bank_accounts WHERE customer_id IS NULL
UNION ALL SELECT 'bank_accounts', 'account_number_not_null', 'not_null', CAST(account_id AS VARCHAR) FROM bank_accounts WHERE account_number IS NULL
UNION ALL SELECT 'bank_accounts', 'currency_not_null', 'not_null', CAST(account_id AS VARCHAR) FROM bank_accounts WHERE currency IS NULL
UNION ALL SELECT 'bank_accounts', 'customer_id_foreign_key', 'foreign_key', CAST(account_id AS VARCHAR) FROM bank_accounts a
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = a.customer_id)
UNION ALL SELECT 'bank_accounts', 'account_number_unique', 'unique', CAST(account_id AS VARCHAR) FROM bank_accounts
  WHERE account_number IN (SELECT account_number FROM bank_accounts WHERE account_number IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'bank_accounts', 'currency_length', 'length', CAST(account_id AS VARCHAR) FROM bank_accounts
  WHERE length(rtrim(currency)) > 3
UNION ALL SELECT 'fx_rates', 'rate_id_primary_key', 'primary_key', CAST(rate_id AS VARCHAR) FROM fx_rates
  WHERE rate_id IS NULL OR rate_id IN (SELECT rate_id FROM fx_rates GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'fx_rates', 'from_currency_not_null', 'not_null', CAST(rate_id AS VARCHAR) FROM fx_rates WHERE from_currency IS NULL
UNION ALL SELECT 'fx_rates', 'to_currency_not_null', 'not_null', CAST(rate_id AS VARCHAR) FROM fx_rates WHERE to_currency IS NULL
UNION ALL SELECT 'fx_rates', 'rate_not_null', 'not_null', CAST(rate_id AS VARCHAR) FROM fx_rates WHERE rate IS NULL
UNION ALL SELECT 'ledger_txns', 'transaction_id_primary_key', 'primary_key', CAST(transaction_id AS VARCHAR) FROM ledger_txns
  WHERE transaction_id IS NULL OR transaction_id IN (SELECT transaction_id FROM ledger_txns GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'ledger_txns', 'from_account_id_foreign_key', 'foreign_key', CAST(transaction_id AS VARCHAR) FROM ledger_txns l
  WHERE from_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = l.from_account_id)
UNION ALL SELECT 'ledger_txns', 'to_account_id_foreign_key', 'foreign_key', CAST(transaction_id AS VARCHAR) FROM ledger_txns l
  WHERE to_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = l.to_account_id)
UNION ALL SELECT 'ledger_txns', 'amount_not_null', 'not_null', CAST(transaction_id AS VARCHAR) FROM ledger_txns WHERE amount IS NULL
UNION ALL SELECT 'ledger_txns', 'currency_not_null', 'not_null', CAST(transaction_id AS VARCHAR) FROM ledger_txns WHERE currency IS NULL
"""


@reads
def account_delete_blockers(bank_accounts: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Try to delete inactive accounts (ON DELETE RESTRICT against the
    ledger): candidates referenced by ledger rows are blocked; the others
    are deleted and the new accounts table is written."""
    refs = (ledger_txns.select(F.explode(F.array_distinct(F.array("from_account_id", "to_account_id")))
                               .alias("account_id"))
            .filter(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("n_refs")))
    cand = bank_accounts.filter(F.col("is_active") == F.lit(False)).select("account_id")
    report = cand.join(refs, "account_id", "left").select(
        "account_id", F.coalesce(F.col("n_refs"), F.lit(0)).cast("bigint").alias("n_refs")) \
        .withColumn("blocked", F.col("n_refs") > 0)
    # The report is stored first, so the ledger is counted once.
    root = new_output_dir(bank_accounts.sparkSession, "account_delete")
    report = write_table(report, f"{root}/delete_report")
    deleted = report.filter(~F.col("blocked")).select("account_id")
    commit_table_set(bank_accounts.sparkSession, {"bank_accounts": bank_accounts.join(deleted, "account_id", "left_anti")},
                     "account_delete", root, {"delete_report": report})
    return report


ACCOUNT_DELETE_BLOCKERS_SQL = """
SELECT a.account_id,
       (SELECT COUNT(*) FROM ledger_txns l WHERE l.from_account_id = a.account_id
                                              OR l.to_account_id = a.account_id) AS n_refs,
       (SELECT COUNT(*) FROM ledger_txns l WHERE l.from_account_id = a.account_id
                                              OR l.to_account_id = a.account_id) > 0 AS blocked
FROM bank_accounts a WHERE a.is_active = FALSE
"""


# ---------------------------------------------------------------- backup

LEDGER_TABLES = ["bank_customers", "bank_accounts", "fx_rates", "ledger_txns", "audit_entries"]


def reconcile(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Whole-row multiset comparison in one grouped shuffle: rows are counted
    +1 from the source and -1 from the copy per distinct row (NULLs equal).
    A row is known by the digest of all its values, so long texts are not
    shuffled."""
    row = F.sha2(F.to_json(F.struct(*source.columns), {"ignoreNullFields": "false"}), 256).alias("_row")
    tagged = source.select(row, F.lit(1).alias("_side")).unionByName(copy.select(row, F.lit(-1).alias("_side")))
    per_row = tagged.groupBy("_row").agg(F.sum("_side").alias("_d"),
                                        F.count_if(F.col("_side") == 1).alias("_src"),
                                        F.count_if(F.col("_side") == -1).alias("_cpy"))
    return per_row.agg(
        F.coalesce(F.sum("_src"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_cpy"), F.lit(0)).cast("bigint").alias("copy_rows"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("bigint").alias("extra_rows"))


def snapshot_tables(tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Copy each table (with its schema) below ``dest`` and reconcile every
    copy with its source. The copy is independent of later source writes."""
    write_tables({f"{dest}/{name}": df for name, df in tables.items()})
    reports = []
    for name, df in tables.items():
        copy = df.sparkSession.read.schema(df.schema).parquet(f"{dest}/{name}")
        reports.append(reconcile(df, copy).select(F.lit(name).alias("table_name"), "*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("matches", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


@reads
def snapshot_ledger(bank_customers: DataFrame, bank_accounts: DataFrame, fx_rates: DataFrame,
                    ledger_txns: DataFrame, audit_entries: DataFrame) -> DataFrame:
    """Back up the five ledger tables to a new snapshot folder and report
    the reconciliation per table."""
    tables = dict(zip(LEDGER_TABLES, [bank_customers, bank_accounts, fx_rates, ledger_txns,
                                      audit_entries]))
    return snapshot_tables(tables, new_output_dir(bank_customers.sparkSession, "snapshot"))


# ---------------------------------------------------------------- ids

def distinct_requests(transfer_requests: DataFrame) -> DataFrame:
    """One row per request_id: repeated rows of a request are copies."""
    return transfer_requests.dropDuplicates(["request_id"])


@reads
def number_new_transactions(transfer_requests: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """New consecutive ledger ids for distinct requests in (requested_at,
    request_id) order, after the highest existing transaction id."""
    top = ledger_txns.agg(F.max("transaction_id").alias("m"))
    reqs = distinct_requests(transfer_requests.select("request_id", "requested_at"))
    return assign_serial(reqs, ["requested_at", "request_id"], "new_id", start_after=top) \
        .select("request_id", "new_id")


NUMBER_NEW_TRANSACTIONS_SQL = """
SELECT request_id, COALESCE((SELECT MAX(transaction_id) FROM ledger_txns), 0)
       + ROW_NUMBER() OVER (ORDER BY requested_at, request_id) AS new_id
FROM (SELECT DISTINCT request_id, requested_at FROM transfer_requests)
"""


# ---------------------------------------------------------------- row rules and exchange differences

@reads
def check_ledger_row_rules(ledger_txns: DataFrame) -> DataFrame:
    """Each ledger row with each row rule that it breaks: positive amounts,
    completion times on completed rows only, known types and statuses."""
    known = {"type_allowed": ("type", ["transfer", "salary", "deposit", "withdrawal", "fee"]),
             "status_allowed": ("status", ["completed", "pending", "failed", "reversed"])}
    broken = [F.when(F.col("amount") <= 0, F.lit("amount_positive")),
              F.when(F.col("completed_at").isNotNull() & (F.col("status") != "completed"),
                     F.lit("completed_at_allowed")),
              *[F.when(~F.col(c).isin(allowed), F.lit(rule)) for rule, (c, allowed) in known.items()]]
    return ledger_txns.select("transaction_id", F.explode(F.array_compact(F.array(*broken))).alias("rule"))


CHECK_LEDGER_ROW_RULES_SQL = """
SELECT transaction_id, 'amount_positive' AS rule FROM ledger_txns WHERE amount <= 0
UNION ALL SELECT transaction_id, 'completed_at_allowed' FROM ledger_txns
WHERE completed_at IS NOT NULL AND status <> 'completed'
UNION ALL SELECT transaction_id, 'type_allowed' FROM ledger_txns
WHERE type NOT IN ('transfer', 'salary', 'deposit', 'withdrawal', 'fee')
UNION ALL SELECT transaction_id, 'status_allowed' FROM ledger_txns
WHERE status NOT IN ('completed', 'pending', 'failed', 'reversed')
"""


@reads
def fx_difference_report(ledger_txns: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Exchange differences per currency and day: foreign-currency rows as
    booked in KZT against their value at the rate in force at that moment.

    Rates become periods that end where the next one starts, so each ledger
    row meets one period of its currency and is summed straight away."""
    starts = fx_rates.filter("to_currency = 'KZT'").groupBy("from_currency", "valid_from").agg(
        F.max_by("rate", "rate_id").alias("rate"))
    following = F.lead("valid_from").over(Window.partitionBy("from_currency").orderBy("valid_from"))
    periods = starts.withColumn("valid_until", following)
    booked = ledger_txns.filter("status = 'completed' and currency <> 'KZT' and amount_kzt is not null")
    in_force = (booked["currency"] == periods["from_currency"]) & (booked["created_at"] >= periods["valid_from"]) \
        & (periods["valid_until"].isNull() | (booked["created_at"] < periods["valid_until"]))
    valued = booked.join(periods, in_force, "left")
    rated = F.col("rate").isNotNull()
    market = F.round(F.coalesce(F.sum(F.col("amount") * F.col("rate")), F.lit(Decimal(0))), 2)
    sums = valued.groupBy("currency", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.count_if(~rated).alias("n_no_rate"),
        F.coalesce(F.sum(F.when(rated, F.col("amount_kzt"))), F.lit(Decimal(0))).cast("decimal(28,2)").alias("booked_kzt"),
        market.cast("decimal(28,2)").alias("market_kzt"))
    return sums.withColumn("difference_kzt", (F.col("booked_kzt") - F.col("market_kzt")).cast("decimal(29,2)"))


FX_DIFFERENCE_REPORT_SQL = """
WITH valued AS (
  SELECT t.currency, CAST(t.created_at AS DATE) AS day, t.amount, t.amount_kzt,
         (SELECT r.rate FROM fx_rates r WHERE r.from_currency = t.currency AND r.to_currency = 'KZT'
          AND r.valid_from <= t.created_at ORDER BY r.valid_from DESC, r.rate_id DESC LIMIT 1) AS rate
  FROM ledger_txns t WHERE t.status = 'completed' AND t.currency <> 'KZT' AND t.amount_kzt IS NOT NULL),
sums AS (
  SELECT currency, day, COUNT(*) AS n_txns, COUNT(*) - COUNT(rate) AS n_no_rate,
         COALESCE(SUM(amount_kzt) FILTER (WHERE rate IS NOT NULL), 0) AS booked_kzt,
         ROUND(COALESCE(SUM(amount * rate), 0), 2) AS market_kzt FROM valued GROUP BY 1, 2)
SELECT *, booked_kzt - market_kzt AS difference_kzt FROM sums
"""
