"""Readers for exports: directories that contain one Parquet dataset per table."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.schemas import DERIVED_TABLES, Table
from inktrail.session import configure
from inktrail.sources.scratch import scratch_folder
from inktrail.sources.store import Store


def export_path(data_dir: str, table: Table) -> str:
    """Return a table's path within an export. Derived tables are prefixed with `app_`."""
    prefix = "app_" if table in DERIVED_TABLES else ""
    return f"{data_dir}/{prefix}{table.name}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an exported table using its declared schema."""
    return configure(spark).read.schema(table.ddl).parquet(export_path(data_dir, table))


def read_export_for_parsing(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read an exported table with enough partitions to parse its JSON in parallel.

    Parsing costs far more than scanning, so a table with too few splits to use every core is
    repartitioned first. A large table keeps its existing partitioning.
    """
    df = read_export(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *table.key)
    )


def register_export(store: Store, data_dir: str, *tables: Table) -> None:
    """Register exported tables in a store. Files are referenced in place and never modified."""
    with store.transaction() as transaction:
        for table in tables:
            if transaction.segments(table):
                raise ValueError(f"{store.root} already has the table {table.name}")
            transaction.adopt(table, export_path(data_dir, table))


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in scratch space, initialized with the given exported tables."""
    store = Store(spark, scratch_folder(spark))
    register_export(store, data_dir, *tables)
    return store
