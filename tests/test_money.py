"""Currency conversion: the SQL functions agree with the DataFrame job."""

from __future__ import annotations

from relata.plans import ledger
from relata.sources import Tables


def test_sql_functions_match_dataframe(spark, sf0001):
    t = Tables(spark, sf0001)
    df = ledger.convert_ledger_to_kzt(t.ledger_txns, t.fx_rates)
    t.ledger_txns.createOrReplaceTempView("ledger_for_sql")
    via_sql = spark.sql("SELECT transaction_id, currency, amount, rate_to_kzt(currency) AS rate_to_kzt, "
                        "to_kzt(amount, currency) AS kzt_value FROM ledger_for_sql")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, df.collect()))


def test_latest_rate_prefers_newest_then_highest_id(spark):
    import datetime as dt
    from decimal import Decimal
    from relata.functions.money import latest_rates
    from relata.sources.schemas import SCHEMAS
    rows = [(1, "USD", "KZT", Decimal("1.000000"), dt.datetime(2024, 1, 1), None),
            (2, "USD", "KZT", Decimal("2.000000"), dt.datetime(2024, 1, 2), None),
            (3, "USD", "KZT", Decimal("3.000000"), dt.datetime(2024, 1, 2), None),
            (4, "usd", "KZT", Decimal("4.000000"), dt.datetime(2024, 1, 1), None),
            (5, "EUR", "KZT", Decimal("5.000000"), dt.datetime(2030, 1, 1), None)]
    got = {(r.from_currency, r.to_currency): r.rate_id
           for r in latest_rates(spark.createDataFrame(rows, SCHEMAS["fx_rates"])).collect()}
    assert got == {("USD", "KZT"): 3, ("usd", "KZT"): 4, ("EUR", "KZT"): 5}
