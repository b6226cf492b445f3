"""Structured Streaming versions of the ledger monitors and the transfer
decision job. Each query keeps its progress (and any aggregation state) in a
checkpoint folder, and writes through an idempotent sink, so a stopped and
restarted query neither loses nor double counts rows."""
