"""relata: relational analytics, integrity checks, set-based table changes and
ledger settlement for a multi-currency bank, an org/staffing database and a
role/grant statement log, written as Spark DataFrame jobs over Parquet.

Subpackages:
  sources    declared table schemas and readers
  functions  Column-level helpers (names, rounding, dates, JSON, currency)
  operators  reusable relational operators (constraints, changes, ids, folds,
             views, layouts, hierarchy closure)
  plans      the named jobs, one function per report or check
  streaming  Structured Streaming versions of the ledger monitors
"""

__version__ = "0.1.0"
