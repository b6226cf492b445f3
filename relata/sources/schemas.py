"""Declared schemas of the stored tables.

Tables are read under these schemas rather than inferred, so a file whose
column types drift fails at read time instead of silently changing results.
Money is always decimal; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    # Ledger
    "bank_customers": (
        "customer_id BIGINT, iin STRING, full_name STRING, phone STRING, email STRING, "
        "status STRING, created_at TIMESTAMP_NTZ, daily_limit_kzt DECIMAL(18,2)"),
    "bank_accounts": (
        "account_id BIGINT, customer_id BIGINT, account_number STRING, currency STRING, "
        "balance DECIMAL(18,2), is_active BOOLEAN, opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ"),
    "fx_rates": (
        "rate_id BIGINT, from_currency STRING, to_currency STRING, rate DECIMAL(18,6), "
        "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"),
    "ledger_txns": (
        "transaction_id BIGINT, from_account_id BIGINT, to_account_id BIGINT, amount DECIMAL(18,2), "
        "currency STRING, exchange_rate DECIMAL(18,6), amount_kzt DECIMAL(18,2), type STRING, "
        "status STRING, created_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, description STRING"),
    "audit_entries": (
        "log_id BIGINT, table_name STRING, record_id BIGINT, action STRING, old_values STRING, "
        "new_values STRING, changed_by STRING, changed_at TIMESTAMP_NTZ, ip_address STRING"),
    "transfer_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, from_account STRING, to_account STRING, "
        "amount DECIMAL(18,2), currency STRING, description STRING, changed_by STRING, ip STRING"),
    "payroll_batches": (
        "batch_id BIGINT, company_account STRING, items STRING, changed_by STRING, ip STRING"),
    "customer_registrations": (
        "registration_id BIGINT, column_list ARRAY<STRING>, iin STRING, full_name STRING, phone STRING, "
        "email STRING, status STRING, daily_limit_kzt DECIMAL(18,2), account_number STRING, "
        "currency STRING, balance DECIMAL(18,2), is_active BOOLEAN"),
    # Shop
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
        "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"),
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, p_retailprice DOUBLE"),
    # Org and staffing
    "departments": "dept_id BIGINT, dept_name STRING, location STRING",
    "staff": (
        "emp_id BIGINT, first_name STRING, last_name STRING, email STRING, dept_id BIGINT, "
        "salary DECIMAL(10,2), hire_date DATE, manager_id BIGINT"),
    "projects": (
        "project_id BIGINT, project_name STRING, dept_id BIGINT, budget DECIMAL(12,2), "
        "start_date DATE, end_date DATE, status STRING, created_date TIMESTAMP_NTZ"),
    "assignments": (
        "assignment_id BIGINT, employee_id BIGINT, project_id BIGINT, hours_worked DECIMAL(5,1), "
        "assignment_date DATE"),
    # Access
    "access_log": (
        "seq BIGINT, action STRING, role STRING, target STRING, privilege STRING, "
        "object_kind STRING, is_superuser BOOLEAN"),
}

# DDL text per table; Spark parses it when a reader is built.
SCHEMAS: dict[str, str] = dict(_DDL)

# Columns each table promises to fill; every other column may hold NULLs.
REQUIRED = {
    "bank_customers": ["customer_id", "full_name", "created_at"],
    "bank_accounts": ["account_id", "customer_id", "account_number", "currency", "opened_at"],
    "fx_rates": ["rate_id", "from_currency", "to_currency", "rate", "valid_from"],
    "ledger_txns": ["transaction_id", "amount", "currency", "type", "status", "created_at"],
    "audit_entries": ["log_id", "table_name", "action", "changed_at"],
    "transfer_requests": ["request_id", "requested_at"],
    "payroll_batches": ["batch_id", "company_account"],
    "customer_registrations": ["registration_id"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
    "part": ["p_partkey"],
    "departments": ["dept_id", "dept_name"],
    "staff": ["emp_id", "first_name", "last_name", "hire_date"],
    "projects": ["project_id", "project_name", "start_date", "status"],
    "assignments": ["assignment_id", "employee_id", "project_id", "assignment_date"],
    "access_log": ["seq", "action", "role"],
}


def schema_of(name: str) -> T.StructType:
    """The declared schema as a StructType (needs an active session)."""
    return T.StructType.fromDDL(SCHEMAS[name])
