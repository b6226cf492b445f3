"""Reusable relational operators built from DataFrame joins, aggregates and
windows: integrity checks, set-based changes, ids, ordered folds, views,
storage layouts and hierarchy closure."""
