"""Declared constraints and column defaults of the stored tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from relata.operators.tables import NOW, ForeignKey, TableSpec
from relata.sources.schemas import SCHEMAS

# Allowed values, compared exactly.
CUSTOMER_STATUSES = ["active", "blocked", "frozen"]
PROJECT_STATUSES = ["Active", "Completed", "On Hold"]


def ledger_specs() -> list[TableSpec]:
    """Customers, accounts, rates and ledger rows, with their defaults
    (customer status 'active', daily limit 5,000,000 KZT, balance 0, active
    accounts, ledger rows 'transfer' / 'pending', clock stamps NOW)."""
    return [
        TableSpec("bank_customers", SCHEMAS["bank_customers"], primary_key=["customer_id"],
                  not_null=["iin", "full_name"], unique=[["iin"]], max_length={"iin": 12},
                  defaults={"status": "active", "created_at": NOW,
                            "daily_limit_kzt": Decimal("5000000.00")}),
        TableSpec("bank_accounts", SCHEMAS["bank_accounts"], primary_key=["account_id"],
                  not_null=["customer_id", "account_number", "currency"],
                  unique=[["account_number"]], max_length={"currency": 3},
                  foreign_keys=[ForeignKey("customer_id", "bank_customers", "customer_id")],
                  defaults={"balance": Decimal("0.00"), "is_active": True, "opened_at": NOW}),
        TableSpec("fx_rates", SCHEMAS["fx_rates"], primary_key=["rate_id"],
                  not_null=["from_currency", "to_currency", "rate"], defaults={"valid_from": NOW}),
        TableSpec("ledger_txns", SCHEMAS["ledger_txns"], primary_key=["transaction_id"],
                  not_null=["amount", "currency"],
                  foreign_keys=[ForeignKey("from_account_id", "bank_accounts", "account_id"),
                                ForeignKey("to_account_id", "bank_accounts", "account_id")],
                  defaults={"type": "transfer", "status": "pending", "created_at": NOW}),
    ]


def staffing_specs() -> list[TableSpec]:
    """Departments, staff, projects and assignments."""
    return [
        TableSpec("departments", SCHEMAS["departments"], primary_key=["dept_id"], not_null=["dept_name"]),
        TableSpec("staff", SCHEMAS["staff"], primary_key=["emp_id"],
                  not_null=["first_name", "last_name", "hire_date"],
                  foreign_keys=[ForeignKey("dept_id", "departments", "dept_id"),
                                ForeignKey("manager_id", "staff", "emp_id")],
                  checks={"salary_positive": F.col("salary") > 0}),
        TableSpec("projects", SCHEMAS["projects"], primary_key=["project_id"],
                  not_null=["project_name", "start_date", "status"],
                  foreign_keys=[ForeignKey("dept_id", "departments", "dept_id")],
                  allowed={"status": PROJECT_STATUSES},
                  checks={"budget_nonnegative": F.col("budget") >= 0,
                          "end_after_start": F.col("end_date") > F.col("start_date")}),
        TableSpec("assignments", SCHEMAS["assignments"], primary_key=["assignment_id"],
                  not_null=["employee_id", "project_id", "assignment_date"],
                  foreign_keys=[ForeignKey("employee_id", "staff", "emp_id"),
                                ForeignKey("project_id", "projects", "project_id")],
                  checks={"hours_positive": F.col("hours_worked") > 0}),
    ]
