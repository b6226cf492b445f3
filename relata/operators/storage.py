"""Writing new table versions under the shared folder.

Parquet files are never changed in place: each change writes a new version
directory, and a table set commits only when its manifest is written last, so
readers see all of a set's tables change together or none of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from relata.session import new_output_dir

# Most table writes submitted to the scheduler at once by write_tables.
CONCURRENT_WRITES = 4


def write_tables(frames: dict[str, DataFrame]) -> None:
    """Write each ``path: df`` pair as Parquet (failing when the path
    exists), submitting up to ``CONCURRENT_WRITES`` jobs at once so that
    small tables of a set write while a large one still holds the cluster.
    Returns after every write has finished; the first failure is raised."""
    def write(item):
        path, df = item
        df.write.mode("errorifexists").parquet(path)

    if len(frames) <= 1:
        for item in frames.items():
            write(item)
        return
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_WRITES, len(frames))) as pool:
        for done in [pool.submit(write, item) for item in frames.items()]:
            done.result()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it
    back, so later steps depend on the stored rows, not on the lineage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def commit_table_set(spark: SparkSession, tables: dict[str, DataFrame],
                     label: str, root: str | None = None,
                     written: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write several tables as one version and commit it with a manifest,
    below ``root`` or a fresh folder. ``written`` names tables that already
    lie below ``root``, each in the folder of its name.

    The manifest (table name to path) is written after every table, so a
    version without a manifest is incomplete and is ignored by
    :func:`read_table_set`.
    """
    root = root or new_output_dir(spark, label)
    paths = {name: f"{root}/{name}" for name in tables}
    write_tables({paths[name]: df for name, df in tables.items()})
    tables = tables | (written or {})
    paths = {name: f"{root}/{name}" for name in tables}
    manifest = spark.createDataFrame(sorted(paths.items()), "table_name string, path string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/_manifest")
    return read_table_set(spark, root, {n: df.schema for n, df in tables.items()})


def read_table_set(spark: SparkSession, root: str, schemas=None) -> dict[str, DataFrame]:
    """Read a committed table set; fails when its manifest is missing."""
    rows = spark.read.schema("table_name string, path string").json(f"{root}/_manifest").collect()
    out = {}
    for r in rows:
        reader = spark.read
        if schemas and r.table_name in schemas:
            reader = reader.schema(schemas[r.table_name])
        out[r.table_name] = reader.parquet(r.path)
    return out


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` once as Parquet in a fresh folder under the shared folder
    and return the stored copy. Cuts lineage like a reliable checkpoint but
    computes the plan only once, and the copy survives executor loss."""
    path = new_output_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
