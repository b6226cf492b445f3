"""Declared table specs on a small e-commerce schema built here (made-up
rows): failing inserts name the broken constraint, defaults fill only absent
columns, values are coerced to declared types, and the staffing validation
agrees with the single-purpose staffing checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relata.operators.constraints import ConstraintViolation
from relata.operators.tables import (NOW, ForeignKey, TableSpec, add_column, apply_defaults,
                                     check_bound, check_range, conform_types, insert_rows,
                                     load_values, validate_tables)
from relata.plans import org_changes
from relata.sources import Tables

CUSTOMERS = TableSpec(
    "customers", "customer_id BIGINT, name STRING, email STRING, registration_date DATE",
    primary_key=["customer_id"], not_null=["name", "email", "registration_date"], unique=[["email"]])


def orders_spec() -> TableSpec:
    return TableSpec(
        "orders", "order_id BIGINT, customer_id BIGINT, total_amount DECIMAL(10,2), status STRING, "
        "created_at TIMESTAMP_NTZ",
        primary_key=["order_id"], not_null=["total_amount", "status"],
        foreign_keys=[ForeignKey("customer_id", "customers", "customer_id")],
        allowed={"status": ["pending", "processing", "shipped", "delivered", "cancelled"]},
        checks={"total_nonnegative": F.col("total_amount") >= 0},
        defaults={"status": "pending", "created_at": NOW})


@pytest.fixture()
def shop(spark):
    customers = load_values(spark, CUSTOMERS, ["customer_id", "name", "email", "registration_date"],
                            [("1", "Ann", "ann@example.test", "2024-01-05"),
                             ("2", "Bob", "bob@example.test", "2024-02-01")])
    orders = load_values(spark, orders_spec(), ["order_id", "customer_id", "total_amount"],
                         [("10", "1", "99.999"), ("11", None, "5")], as_of="2024-03-01 10:00:00")
    return customers, orders


def test_load_values_coerces_and_defaults(shop):
    customers, orders = shop
    rows = {r.order_id: r for r in orders.collect()}
    assert rows[10].total_amount == Decimal("100.00")
    assert rows[10].status == "pending" and rows[10].created_at == dt.datetime(2024, 3, 1, 10)
    assert customers.schema["registration_date"].dataType.typeName() == "date"


def test_bad_values_are_reported(spark):
    raw = spark.createDataFrame([("1", "x", "not-a-date", "e")], "customer_id string, name string, "
                                "registration_date string, email string")
    _, problems = conform_types(raw, CUSTOMERS)
    assert [(r.column, r.problem) for r in problems.collect()] == [("registration_date", "bad value")]
    with pytest.raises(ConstraintViolation):
        load_values(spark, orders_spec(), ["order_id", "total_amount"], [("1", "123456789012.5")])


def test_defaults_keep_explicit_null(spark):
    df = spark.createDataFrame([(1, None)], "order_id long, status string")
    out = apply_defaults(df, orders_spec(), "2024-01-01 00:00:00").first()
    assert out.status is None


@pytest.mark.parametrize("row,kind", [
    ((12, 2, Decimal("-1.00"), "pending"), "check"),
    ((13, 2, Decimal("1.00"), "lost"), "check"),
    ((14, 7, Decimal("1.00"), "pending"), "foreign_key"),
    ((10, 2, Decimal("1.00"), "pending"), "primary_key"),
    ((15, 2, None, "pending"), "not_null"),
])
def test_failing_inserts_name_the_constraint(spark, shop, row, kind):
    customers, orders = shop
    new = spark.createDataFrame([row], "order_id long, customer_id long, total_amount decimal(10,2), "
                                "status string").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    with pytest.raises(ConstraintViolation, match=kind):
        insert_rows(orders, new, orders_spec(), {"customers": customers})


def test_good_insert_returns_rows(spark, shop):
    customers, orders = shop
    new = spark.createDataFrame([(20, None, Decimal("3.00"), "shipped", None)], orders.schema)
    inserted, table = insert_rows(orders, new, orders_spec(), {"customers": customers})
    assert inserted.count() == 1 and table.count() == orders.count() + 1


def test_unique_ignores_nulls_and_report_mode(spark, shop):
    customers, _ = shop
    dup = customers.unionByName(spark.createDataFrame(
        [(3, "Cy", "ann@example.test", dt.date(2024, 1, 1)), (4, "Di", None, dt.date(2024, 1, 1)),
         (5, "Ed", None, dt.date(2024, 1, 1))], customers.schema))
    v = validate_tables({"customers": dup}, [CUSTOMERS])
    got = sorted((r.constraint_name, r.row_key) for r in v.collect())
    assert got == [("email_not_null", "4"), ("email_not_null", "5"),
                   ("email_unique", "1"), ("email_unique", "3")]
    with pytest.raises(ConstraintViolation):
        validate_tables({"customers": dup}, [CUSTOMERS], mode="strict")


def test_range_bound_and_add_column(spark):
    df = spark.createDataFrame([(1, 17), (2, 18), (3, 65), (4, 66), (5, None)], "id long, age int")
    assert sorted(r.id for r in check_range(df, "age", 18, 65, "id").collect()) == [1, 4]
    assert sorted(r.id for r in check_bound(df, "age", ">", 20, "id").collect()) == [1, 2]
    added = add_column(df, "flag", "boolean", True)
    assert add_column(added, "flag", "boolean", False) is added
    assert added.filter("flag").count() == 5


def test_staffing_validation_agrees_with_checks(spark, sf001):
    t = Tables(spark, sf001)
    v = org_changes.validate_staffing_tables(t.departments, t.staff, t.projects, t.assignments)
    fk = v.filter(F.col("kind") == "foreign_key").count()
    refs = org_changes.check_staff_references(t.staff, t.departments, t.projects, t.assignments).count()
    assert fk == refs
    rules = v.filter(F.col("kind") == "check").count()
    assert rules == org_changes.check_staff_rules(t.staff, t.projects, t.assignments).count()
