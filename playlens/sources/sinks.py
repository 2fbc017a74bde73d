"""Writing results: Parquet datasets, single-file exports and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replaces the dataset at ``path`` (the whole dataset, every partition)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def parquet_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the Parquet data files directly inside ``folder``."""
    fs, hpath = filesystem(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if n.endswith(".parquet") and not n.startswith((".", "_")))


def write_single_parquet(df: DataFrame, folder: str, file_name: str, order: Sequence[Column]) -> str:
    """Writes ``df`` as exactly one Parquet file ``<folder>/<file_name>``, sorted by ``order``.

    Meant for small results (a report, a top-k): all rows go to one task and are
    sorted there, so their order does not depend on how partitions are put
    together.  Spark's overwrite replaces the folder of an earlier run.  The
    one part file written is then renamed through the Hadoop file system, so
    it works on any storage Spark writes to.
    """
    spark = df.sparkSession
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").parquet(folder)
    parts = [n for n in parquet_data_files(spark, folder) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {parts}")
    fs, hfolder = filesystem(spark, folder)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(hfolder, parts[0])
    dst = jvm.org.apache.hadoop.fs.Path(hfolder, file_name)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {src} to {dst}")
    return dst.toString()


def _forget_table(spark: SparkSession, name: str) -> None:
    """Takes an external table out of the catalog; its files stay where they are."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"table {name} owns its files and would lose them")
        spark.sql(f"DROP TABLE {name}")


def register_parquet_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """(Re)registers an external Parquet table over ``path`` in the catalog.

    The schema is read from the files themselves.  For a partitioned folder
    the partitions are discovered, so queries by name see every one.
    """
    _forget_table(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_table(spark: SparkSession, name: str, columns: str, path: str) -> None:
    """Declares an external Parquet table ``name (columns)`` stored at ``path``.

    ``columns`` is a DDL column list such as ``"id bigint, name string"``.
    An existing table of that name is replaced (its files are not touched).
    """
    _forget_table(spark, name)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def insert_rows(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Writes ``df`` into catalog table ``name`` by column position."""
    df.write.insertInto(name, overwrite=overwrite)
