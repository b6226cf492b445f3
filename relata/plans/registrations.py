"""Entering new rows: customers with a first account, customers through a
view, requests into the ledger, and raw ledger tables under their constraints.

Every job stores the new tables and the refused rows as one set and leaves the
old tables as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.constraints import with_first_holder
from relata.operators.ids import assign_serial
from relata.operators.storage import commit_table_set, materialize
from relata.operators.tables import apply_defaults, fill_omitted
from relata.operators.views import WritableView
from relata.plans.payroll import accounts_by_number
from relata.sources import reads
from relata.sources.specs import ledger_specs

# The view that registrations may go through.
ACTIVE_CUSTOMERS = ["iin", "full_name", "phone", "email", "status"]


def _now(as_of: dt.datetime | None) -> dt.datetime:
    """One clock reading for all rows of a job (UTC, as the session's clock)."""
    return as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _taken(stored: DataFrame, offered: DataFrame, value: str) -> DataFrame:
    """Values that are stored already, or offered by more than one row."""
    return stored.union(offered.groupBy(value).count().filter("count > 1").select(value)).dropna().distinct()


def _flagged(df: DataFrame, values: DataFrame, column: str, flag: str) -> DataFrame:
    marks = values.toDF("_value").withColumn(flag, F.lit(True))
    return df.join(marks, F.col(column) == F.col("_value"), "left").drop("_value")


def _numbered(decided: DataFrame, key: str) -> DataFrame:
    """Number the accepted rows (those without a problem) from 1 by ``key``;
    refused rows have no number. Both are read from one stored copy."""
    ordered = assign_serial(decided.withColumn("_refused", F.col("problem").isNotNull()), ["_refused", key], "_n")
    return ordered.withColumn("_n", F.when(~F.col("_refused"), F.col("_n"))).drop("_refused")


@reads
def apply_column_defaults(customer_registrations: DataFrame, bank_customers: DataFrame, bank_accounts: DataFrame,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Register new customers, each with a first account.

    Columns that a form left out take their declared defaults; a NULL that was
    entered stays NULL. A registration is refused for a missing value, a value
    that is too long, or a national id or account number that is stored or
    offered twice. Accepted ones get the next customer and account ids in the
    order of registration. Stores the new customers and accounts tables, each
    new account naming its customer, and the refused rows with their problem.
    """
    customers, accounts = ledger_specs()[:2]
    rows = fill_omitted(fill_omitted(customer_registrations, customers, "column_list"), accounts, "column_list") \
        .withColumns({"iin": F.rtrim("iin"), "currency": F.rtrim("currency")})
    rows = _flagged(rows, _taken(bank_customers.select(F.rtrim("iin")), rows, "iin"), "iin", "_iin_taken")
    rows = _flagged(rows, _taken(bank_accounts.select("account_number"), rows, "account_number"), "account_number", "_number_taken")
    problem = (F.when(F.col("iin").isNull() | F.col("full_name").isNull() | F.col("account_number").isNull()
                      | F.col("currency").isNull(), "missing value")
               .when((F.length("iin") > customers.max_length["iin"])
                     | (F.length("currency") > accounts.max_length["currency"]), "too long")
               .when(F.col("_iin_taken"), "iin taken").when(F.col("_number_taken"), "account number taken"))
    numbered = _numbered(rows.withColumn("problem", problem).drop("_iin_taken", "_number_taken"), "registration_id")
    tops = bank_customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_customers")).crossJoin(
        bank_accounts.agg(F.coalesce(F.max("account_id"), F.lit(0)).alias("_accounts")))  # one row
    decided = materialize(numbered.crossJoin(F.broadcast(tops)).withColumns({
        "customer_id": F.col("_customers") + F.col("_n"), "account_id": F.col("_accounts") + F.col("_n")})
        .drop("_n", "_customers", "_accounts"), "registrations")

    accepted, now = decided.filter(F.col("problem").isNull()), _now(as_of)

    def new_rows(spec) -> DataFrame:
        columns = [c for c in spec.schema.names if c in accepted.columns]
        return apply_defaults(accepted.select(*columns), spec, now)

    commit_table_set(decided.sparkSession, {
        "bank_customers": bank_customers.unionByName(new_rows(customers)),
        "bank_accounts": bank_accounts.unionByName(new_rows(accounts)),
        "refused_registrations": decided.filter(F.col("problem").isNotNull()).drop("customer_id", "account_id"),
    }, "register_customers")
    return decided.select("registration_id", "customer_id", "account_id", "status", "daily_limit_kzt", "balance",
                          "is_active", "problem")


APPLY_COLUMN_DEFAULTS_SQL = """
WITH filled AS (
  SELECT registration_id,
         CASE WHEN list_contains(column_list, 'iin') THEN rtrim(iin, ' ') END AS iin,
         CASE WHEN list_contains(column_list, 'full_name') THEN full_name END AS full_name,
         CASE WHEN list_contains(column_list, 'account_number') THEN account_number END AS account_number,
         CASE WHEN list_contains(column_list, 'currency') THEN rtrim(currency, ' ') END AS currency,
         CASE WHEN list_contains(column_list, 'status') THEN status ELSE 'active' END AS status,
         CASE WHEN list_contains(column_list, 'daily_limit_kzt') THEN daily_limit_kzt ELSE 5000000 END AS daily_limit_kzt,
         CASE WHEN list_contains(column_list, 'balance') THEN balance ELSE 0 END AS balance,
         CASE WHEN list_contains(column_list, 'is_active') THEN is_active ELSE TRUE END AS is_active
  FROM customer_registrations),
checked AS (
  SELECT *, CASE
    WHEN iin IS NULL OR full_name IS NULL OR account_number IS NULL OR currency IS NULL THEN 'missing value'
    WHEN length(iin) > 12 OR length(currency) > 3 THEN 'too long'
    WHEN count(*) OVER (PARTITION BY iin) > 1
      OR EXISTS (SELECT 1 FROM bank_customers c WHERE rtrim(c.iin, ' ') = f.iin) THEN 'iin taken'
    WHEN count(*) OVER (PARTITION BY account_number) > 1
      OR EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_number = f.account_number) THEN 'account number taken'
    END AS problem
  FROM filled f),
numbered AS (SELECT *, row_number() OVER (PARTITION BY problem IS NULL ORDER BY registration_id) AS n FROM checked)
SELECT registration_id,
       CASE WHEN problem IS NULL THEN n + (SELECT coalesce(max(customer_id), 0) FROM bank_customers) END AS customer_id,
       CASE WHEN problem IS NULL THEN n + (SELECT coalesce(max(account_id), 0) FROM bank_accounts) END AS account_id,
       status, daily_limit_kzt, balance, is_active, problem
FROM numbered
"""


@reads
def register_through_view(customer_registrations: DataFrame, bank_customers: DataFrame,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Register customers one by one through a view of active customers.

    The view hides the daily limit, so that takes its default whatever a form
    says. The table's own rules hold for every row, shown by the view or not:
    required values, the length of the national id, and its uniqueness among
    stored customers and registrations accepted before. Last comes the view's
    check: a row that the view would not show is refused. Stores the new
    customers table and the refused rows with their problem.
    """
    spec, view = ledger_specs()[0], WritableView(ACTIVE_CUSTOMERS, F.col("status") == "active")
    rows = fill_omitted(customer_registrations, spec, "column_list", view.columns).withColumn("iin", F.rtrim("iin")) \
        .select("registration_id", *view.columns, "daily_limit_kzt")
    rows = _flagged(rows, bank_customers.select(F.rtrim("iin")).dropna().distinct(), "iin", "_stored")
    problem = (F.when(F.col("iin").isNull() | F.col("full_name").isNull(), "missing value")
               .when(F.length("iin") > spec.max_length["iin"], "iin too long")
               .when(F.col("_stored"), "iin taken"))
    shown = F.coalesce(view.predicate, F.lit(False))
    rows = with_first_holder(rows.withColumn("problem", problem), "iin", "registration_id",
                             F.col("problem").isNull() & shown, "_holder")
    problem = F.coalesce("problem", F.when(F.col("_holder") < F.col("registration_id"), "iin taken")
                         .when(~shown, "outside the view"))
    numbered = _numbered(rows.withColumn("problem", problem).drop("_stored", "_holder"), "registration_id")
    top = bank_customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_top"))
    decided = materialize(numbered.crossJoin(F.broadcast(top)).withColumn("customer_id", F.col("_top") + F.col("_n"))
                          .drop("_n", "_top"), "view_registrations")
    accepted = decided.filter(F.col("problem").isNull()).drop("registration_id", "problem")
    commit_table_set(decided.sparkSession, {
        "bank_customers": bank_customers.unionByName(apply_defaults(accepted, spec, _now(as_of))),
        "refused_registrations": decided.filter(F.col("problem").isNotNull()).drop("customer_id"),
    }, "register_through_view")
    return decided.select("registration_id", "status", "daily_limit_kzt", "problem")


@reads
def stage_transfer_requests(transfer_requests: DataFrame, bank_accounts: DataFrame, ledger_txns: DataFrame,
                            as_of: dt.datetime | None = None) -> DataFrame:
    """Enter valid transfer requests in the ledger as pending rows.

    Each request counts once. It needs a positive amount, two known accounts
    and a currency that fits its column. Staged rows get the next transaction
    ids in the order they were requested. Stores the new ledger and the other
    requests with their reason.
    """
    spec, numbers = ledger_specs()[3], accounts_by_number(bank_accounts)
    rows = transfer_requests.dropDuplicates(["request_id"]).withColumn("currency", F.rtrim("currency"))
    for side in ("from", "to"):
        rows = rows.join(numbers.toDF(f"{side}_account", f"{side}_account_id"), f"{side}_account", "left")
    problem = (F.when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "amount must be positive")
               .when(F.col("from_account_id").isNull(), "unknown sender")
               .when(F.col("to_account_id").isNull(), "unknown receiver")
               .when(F.col("currency").isNull(), "missing currency")
               .when(F.length("currency") > 3, "currency too long"))
    decided = materialize(rows.withColumn("problem", problem), "staged_requests")
    top = ledger_txns.agg(F.max("transaction_id"))
    staged = assign_serial(decided.filter(F.col("problem").isNull()), ["requested_at", "request_id"], "transaction_id", top) \
        .withColumn("description", F.coalesce("description", F.lit("transfer")))
    staged = materialize(staged.select("request_id", *[c for c in spec.schema.names if c in staged.columns]), "staged_rows")
    new = apply_defaults(staged.drop("request_id"), spec, _now(as_of))
    commit_table_set(decided.sparkSession, {
        "ledger_txns": ledger_txns.unionByName(new),
        "refused_requests": decided.filter(F.col("problem").isNotNull()).select(*transfer_requests.columns, "problem"),
    }, "stage_requests")
    return staged.select("request_id", "transaction_id", "from_account_id", "to_account_id", "amount", "currency",
                         F.lit(spec.defaults["type"]).alias("type"), F.lit(spec.defaults["status"]).alias("status"), "description")


STAGE_TRANSFER_REQUESTS_SQL = """
WITH numbers AS (SELECT account_number, min(account_id) AS account_id FROM bank_accounts GROUP BY 1)
SELECT request_id,
       row_number() OVER (ORDER BY requested_at, request_id) + (SELECT coalesce(max(transaction_id), 0) FROM ledger_txns) AS transaction_id,
       s.account_id AS from_account_id, r.account_id AS to_account_id, amount, rtrim(currency, ' ') AS currency,
       'transfer' AS type, 'pending' AS status, coalesce(description, 'transfer') AS description
FROM (SELECT DISTINCT * FROM transfer_requests) t
JOIN numbers s ON s.account_number = t.from_account JOIN numbers r ON r.account_number = t.to_account
WHERE amount > 0 AND length(rtrim(currency, ' ')) <= 3
"""


@reads
def load_constrained_ledger(bank_customers: DataFrame, bank_accounts: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Load raw customers, accounts and ledger rows under their constraints.

    Tables are loaded in this order and rows by ascending id. A refused row
    counts as absent, so whatever depends on it is refused too. Stores the
    accepted rows of each table and the refused ones with their problem, and
    returns what was refused.
    """
    customers = bank_customers.withColumn("iin", F.rtrim("iin"))
    problem = F.when(F.col("iin").isNull(), "missing iin").when(F.length("iin") > 12, "iin too long")
    customers = with_first_holder(customers.withColumn("problem", problem), "iin", "customer_id",
                                  F.col("problem").isNull(), "_holder")
    customers = materialize(customers.withColumn("problem", F.coalesce("problem", F.when(
        F.col("_holder") < F.col("customer_id"), "iin taken"))).drop("_holder"), "load_customers")

    known = customers.filter(F.col("problem").isNull()).select("customer_id")
    accounts = _flagged(bank_accounts.withColumn("currency", F.rtrim("currency")), known, "customer_id", "_known")
    problem = F.when(F.col("_known").isNull(), "unknown customer").when(F.length("currency") > 3, "currency too long")
    accounts = with_first_holder(accounts.withColumn("problem", problem), "account_number", "account_id",
                                 F.col("problem").isNull(), "_holder")
    accounts = materialize(accounts.withColumn("problem", F.coalesce("problem", F.when(
        F.col("_holder") < F.col("account_id"), "account number taken"))).drop("_holder", "_known"), "load_accounts")

    # Most references are good, so the ledger is joined with the bad ones only.
    used = ledger_txns.select("from_account_id").union(ledger_txns.select("to_account_id")).dropna().distinct()
    known = accounts.filter(F.col("problem").isNull()).select(F.col("account_id").alias("from_account_id"))
    absent = materialize(used.join(known, "from_account_id", "left_anti"), "absent_accounts")
    txns = ledger_txns.withColumn("currency", F.rtrim("currency"))
    txns = _flagged(_flagged(txns, absent, "from_account_id", "_no_sender"), absent, "to_account_id", "_no_receiver")
    txns = materialize(txns.withColumn("problem", F.when(F.length("currency") > 3, "currency too long").when(
        F.col("_no_sender"), "unknown sender").when(F.col("_no_receiver"), "unknown receiver"))
        .drop("_no_sender", "_no_receiver"), "load_ledger")

    loaded = {"bank_customers": customers, "bank_accounts": accounts, "ledger_txns": txns}
    refused = {f"refused_{name}": df.filter(F.col("problem").isNotNull()) for name, df in loaded.items()}
    stored = commit_table_set(txns.sparkSession, refused | {
        name: df.filter(F.col("problem").isNull()).drop("problem") for name, df in loaded.items()}, "constrained_load")
    parts = [stored[f"refused_{name}"].select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"), "problem")
             for name, df in loaded.items()]
    return parts[0].union(parts[1]).union(parts[2])


LOAD_CONSTRAINED_LEDGER_SQL = """
WITH c1 AS (
  SELECT customer_id, rtrim(iin, ' ') AS iin,
         CASE WHEN iin IS NULL THEN 'missing iin' WHEN length(rtrim(iin, ' ')) > 12 THEN 'iin too long' END AS p
  FROM bank_customers),
c AS (SELECT customer_id, coalesce(p, CASE WHEN customer_id > min(customer_id) FILTER (p IS NULL) OVER (PARTITION BY iin)
                                           THEN 'iin taken' END) AS problem FROM c1),
a1 AS (
  SELECT account_id, account_number,
         CASE WHEN customer_id NOT IN (SELECT customer_id FROM c WHERE problem IS NULL) THEN 'unknown customer'
              WHEN length(rtrim(currency, ' ')) > 3 THEN 'currency too long' END AS p
  FROM bank_accounts),
a AS (SELECT account_id, coalesce(p, CASE WHEN account_id > min(account_id) FILTER (p IS NULL) OVER (PARTITION BY account_number)
                                          THEN 'account number taken' END) AS problem FROM a1),
t AS (
  SELECT transaction_id, CASE WHEN length(rtrim(currency, ' ')) > 3 THEN 'currency too long'
    WHEN from_account_id NOT IN (SELECT account_id FROM a WHERE problem IS NULL) THEN 'unknown sender'
    WHEN to_account_id NOT IN (SELECT account_id FROM a WHERE problem IS NULL) THEN 'unknown receiver' END AS problem
  FROM ledger_txns)
SELECT 'bank_customers' AS table_name, customer_id AS row_id, problem FROM c WHERE problem IS NOT NULL
UNION ALL SELECT 'bank_accounts', account_id, problem FROM a WHERE problem IS NOT NULL
UNION ALL SELECT 'ledger_txns', transaction_id, problem FROM t WHERE problem IS NOT NULL
"""
