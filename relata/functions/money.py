"""Currency conversion over the rate history.

The rate for a pair is the row with the greatest valid_from (even one in the
future), ties to the highest rate_id; valid_to is ignored and no inverse or
cross rates are derived. Codes compare exactly. A same-currency conversion is
1 by definition.

The latest-rate dimension holds one row per currency pair present in the
rate history, a size fixed by the number of currency codes rather than by
ledger volume, so it is the one table these jobs broadcast explicitly, after
a row count confirms it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOME_CURRENCY = "KZT"


def latest_rates(fx_rates: DataFrame) -> DataFrame:
    """``from_currency, to_currency, rate_id, rate, valid_from`` per pair.

    A grouped ``max`` over the struct (valid_from, rate_id, rate) picks the
    newest row with partial aggregation, so no pair's history is sorted.
    """
    best = F.max(F.struct("valid_from", "rate_id", "rate")).alias("_best")
    return fx_rates.groupBy("from_currency", "to_currency").agg(best).select(
        "from_currency", "to_currency", F.col("_best.rate_id").alias("rate_id"),
        F.col("_best.rate").alias("rate"), F.col("_best.valid_from").alias("valid_from"))


def rates_into(fx_rates: DataFrame, target: str = HOME_CURRENCY) -> DataFrame:
    """``currency, rate``: latest rate of (currency, target) pairs."""
    return latest_rates(fx_rates).filter(F.col("to_currency") == target).select(
        F.col("from_currency").alias("currency"), "rate")


def rates_from(fx_rates: DataFrame, source: str = HOME_CURRENCY) -> DataFrame:
    """``currency, rate``: latest rate of (source, currency) pairs."""
    return latest_rates(fx_rates).filter(F.col("from_currency") == source).select(
        F.col("to_currency").alias("currency"), "rate")


def with_rate(df: DataFrame, currency_col: str, rates: DataFrame, out: str,
              identity: str = HOME_CURRENCY) -> DataFrame:
    """Attach ``out``: 1 when ``currency_col`` equals ``identity``, else the
    rate for that exact code from ``rates`` (``currency, rate``), else NULL.
    ``rates`` is broadcast only when a count shows it is small.
    """
    from relata.operators.joins import broadcast_if_small
    r = broadcast_if_small(rates.select(F.col("currency").alias(f"_{out}_cur"),
                                        F.col("rate").alias(f"_{out}_rate")))
    j = df.join(r, F.col(currency_col) == F.col(f"_{out}_cur"), "left")
    rate = F.when(F.col(currency_col) == identity, F.lit(1).cast("decimal(18,6)")) \
            .otherwise(F.col(f"_{out}_rate"))
    return j.withColumn(out, rate.cast("decimal(18,6)")).drop(f"_{out}_cur", f"_{out}_rate")


def convert(amount: Column | str, rate: Column | str) -> Column:
    """Exact, unrounded product: decimal(18,2) x decimal(18,6) = decimal(37,8)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return a * r


def register_functions(fx_rates: DataFrame) -> None:
    """Make the conversion callable by name from SQL and views:
    ``rate_to_kzt(currency)`` and ``to_kzt(amount, currency)``."""
    spark = fx_rates.sparkSession
    rates_into(fx_rates).createOrReplaceTempView("latest_rates_to_kzt")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION rate_to_kzt(cur STRING)
        RETURNS DECIMAL(18,6)
        RETURN CASE WHEN cur = 'KZT' THEN CAST(1 AS DECIMAL(18,6))
                    ELSE (SELECT MAX(r.rate) FROM latest_rates_to_kzt r WHERE r.currency = cur) END
    """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION to_kzt(amount DECIMAL(18,2), cur STRING)
        RETURNS DECIMAL(37,8)
        RETURN amount * rate_to_kzt(cur)
    """)
