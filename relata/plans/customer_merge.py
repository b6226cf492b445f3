"""One record for each person who was registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.storage import commit_table_set, write_table
from relata.session import new_output_dir
from relata.sources import reads

# Taken from the newest row that has a value, each on its own.
MERGED_FIELDS = ["full_name", "phone", "email", "status", "daily_limit_kzt"]


@reads
def merge_duplicate_customers(bank_customers: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Merge customers that share a national id, outer spaces aside, into the
    record with the lowest id, and move their accounts to it.

    Each field comes from the newest row that has it, so a merged record may
    combine several. Stores the new customers and accounts tables and which
    record went into which, and returns the merged records. A person's rows
    are reduced before the shuffle, and only accounts of merged customers are
    looked at twice.
    """
    spark, root = bank_customers.sparkSession, new_output_dir(bank_customers.sparkSession, "merge_customers")
    person = F.trim("iin")
    rows = bank_customers.withColumn("_person", F.when(person != "", person))
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("created_at", "customer_id", c)))[c].alias(c) for c in MERGED_FIELDS]
    merged = rows.filter(F.col("_person").isNotNull()).groupBy(F.col("_person").alias("iin")).agg(
        F.min("customer_id").alias("customer_id"), *newest, F.count(F.lit(1)).alias("n_customers")).filter("n_customers > 1")
    merged = write_table(merged, f"{root}/merged_records")
    moves = write_table(rows.join(merged.select(F.col("iin").alias("_person"), F.col("customer_id").alias("merged_into")), "_person")
                        .select("customer_id", "merged_into"), f"{root}/merged_into")

    accounts = bank_accounts.join(moves, "customer_id", "left")
    kept = bank_customers.join(moves, "customer_id", "left").filter(
        F.col("merged_into").isNull() | (F.col("merged_into") == F.col("customer_id")))
    new = merged.select("customer_id", *[F.col(c).alias(f"_{c}") for c in ["iin", *MERGED_FIELDS]], F.lit(True).alias("_merged"))
    customers = kept.join(new, "customer_id", "left").withColumns(
        {c: F.when(F.col("_merged"), F.col(f"_{c}")).otherwise(F.col(c)) for c in ["iin", *MERGED_FIELDS]})
    stored = commit_table_set(spark, {
        "bank_customers": customers.select(*bank_customers.columns),
        "bank_accounts": accounts.withColumn("customer_id", F.coalesce("merged_into", "customer_id")).select(*bank_accounts.columns),
    }, "merge_customers", root, {"merged_records": merged, "merged_into": moves})
    owned = stored["bank_accounts"].join(merged.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id") \
                                   .agg(F.count(F.lit(1)).alias("n_accounts"))
    return merged.join(owned, "customer_id", "left").select(
        "customer_id", "iin", *MERGED_FIELDS, "n_customers", F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"))


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH c AS (SELECT *, trim(iin, ' ') AS person FROM bank_customers WHERE trim(iin, ' ') <> '')
SELECT min(customer_id) AS customer_id, person AS iin,
       (SELECT full_name FROM c x WHERE x.person = c.person AND full_name IS NOT NULL ORDER BY created_at DESC, customer_id DESC LIMIT 1) AS full_name,
       (SELECT phone FROM c x WHERE x.person = c.person AND phone IS NOT NULL ORDER BY created_at DESC, customer_id DESC LIMIT 1) AS phone,
       (SELECT email FROM c x WHERE x.person = c.person AND email IS NOT NULL ORDER BY created_at DESC, customer_id DESC LIMIT 1) AS email,
       (SELECT status FROM c x WHERE x.person = c.person AND status IS NOT NULL ORDER BY created_at DESC, customer_id DESC LIMIT 1) AS status,
       (SELECT daily_limit_kzt FROM c x WHERE x.person = c.person AND daily_limit_kzt IS NOT NULL
        ORDER BY created_at DESC, customer_id DESC LIMIT 1) AS daily_limit_kzt,
       count(*) AS n_customers,
       (SELECT count(*) FROM bank_accounts a JOIN c x USING (customer_id) WHERE x.person = c.person) AS n_accounts
FROM c GROUP BY person HAVING count(*) > 1
"""
