"""Account statements: what moved on every account, in booking order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.ids import running_totals
from relata.sources import reads


def account_movements(bank_accounts: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """One row for each side of a completed ledger row that is a stored
    account: money out is negative. A transfer from an account to itself has
    both sides."""
    done = ledger_txns.filter(F.col("status") == "completed")

    def side(own: str, other: str, incoming: bool) -> DataFrame:
        change = F.col("amount_kzt") if incoming else -F.col("amount_kzt")
        return done.select(F.col(own).alias("account_id"), "transaction_id", "completed_at",
                           F.col(other).alias("other_account_id"), change.cast("decimal(18,2)").alias("change_kzt"),
                           F.lit(incoming).alias("incoming"))

    legs = side("from_account_id", "to_account_id", False).unionByName(side("to_account_id", "from_account_id", True))
    return legs.join(bank_accounts.select("account_id"), "account_id", "left_semi")


@reads
def account_statements(bank_accounts: DataFrame, ledger_txns: DataFrame, newest_first: bool = False) -> DataFrame:
    """Every completed movement of every account with its running net total in
    KZT, as a sorted report.

    Lines are numbered in booking order: by completion time (unknown times
    last), then transaction, then money out before money in. The result is
    sorted by account and line, or with ``newest_first`` from the last line
    of each account back, so that unknown times come first. One account's
    lines are spread over as many tasks as they need, both when they are
    totalled and when they are sorted.
    """
    order = [F.col("completed_at").asc_nulls_last(), F.col("transaction_id").asc(), F.col("incoming").asc()]
    lines = running_totals(account_movements(bank_accounts, ledger_txns), ["account_id"], order, "change_kzt",
                           "line_no", "running_kzt")
    report = lines.select("account_id", F.col("line_no").cast("bigint").alias("line_no"), "transaction_id", "completed_at",
                          "other_account_id", "change_kzt", F.col("running_kzt").cast("decimal(28,2)").alias("running_kzt"))
    return report.orderBy("account_id", F.desc("line_no") if newest_first else F.asc("line_no"))


ACCOUNT_STATEMENTS_SQL = """
WITH legs AS (
  SELECT from_account_id AS account_id, transaction_id, completed_at, to_account_id AS other_account_id,
         -amount_kzt AS change_kzt, 0 AS incoming
  FROM ledger_txns WHERE status = 'completed'
  UNION ALL
  SELECT to_account_id, transaction_id, completed_at, from_account_id, amount_kzt, 1
  FROM ledger_txns WHERE status = 'completed'),
lines AS (
  SELECT *, row_number() OVER w AS line_no, sum(coalesce(change_kzt, 0)) OVER w AS running_kzt
  FROM legs WHERE account_id IN (SELECT account_id FROM bank_accounts)
  WINDOW w AS (PARTITION BY account_id ORDER BY completed_at NULLS LAST, transaction_id, incoming
               ROWS UNBOUNDED PRECEDING))
SELECT account_id, line_no, transaction_id, completed_at, other_account_id, change_kzt, running_kzt
FROM lines ORDER BY account_id, line_no
"""
