"""Publishing tables: the Spark catalog, a folder of Parquet tables, or JDBC.

A published table is replaced as a whole on every run. Key checks belong before
publishing (see :func:`ledgerloom.plans.audits.primary_key_violations`).
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.session import state_path


# A version made by publish_folders has this column first.
_FOLDERS = "_folders_of_this_version"


def new_version_id() -> str:
    """A fresh, time-ordered folder id (starts with a letter so it stays text)."""
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def committed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Folders under ``folder`` that match ``pattern`` and were written completely, by name."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(folder, f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(st.getPath().getParent().toString() for st in found or [])


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new version under ``folder``; nothing is overwritten."""
    path = os.path.join(folder, f"version={new_version_id()}")
    df.write.mode("errorifexists").parquet(path)
    return path


class WorkFiles:
    """Intermediate tables of one run, in a new folder of its own under the session's shared folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, state_path(spark, job, uuid.uuid4().hex)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as ``name`` and read again."""
        return self.spark.read.parquet(write_version(df, os.path.join(self.folder, name)))

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder, name)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def move_version(spark: SparkSession, staged: str, folder: str) -> str:
    """Move a version staged elsewhere in the same file system under ``folder``."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(staged)
    target = jvm.org.apache.hadoop.fs.Path(folder, f"version={new_version_id()}")
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {staged} to {target}")
    return target.toString()


def publish(spark: SparkSession, name: str, path: str, location: str | None = None, schema: StructType | None = None) -> None:
    """Make a written version the current table ``name`` (see :func:`replace_table`).

    With its ``schema`` no file is opened for the columns, which counts for many small tables.
    """
    if location is None:
        publish_version(spark, name, path, schema)
    else:
        reader = spark.read if schema is None else spark.read.schema(schema)
        reader.parquet(path).createOrReplaceTempView(name)


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed version under ``folder``, if any."""
    return next(reversed(committed_folders(spark, folder, "version=*")), None)


def tables_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse where published versions are kept."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "ledgerloom_tables")


def publish_version(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> None:
    """Point catalog table ``name`` at the written version ``path``.

    The table is external: replacing it changes only the catalog entry, so no data
    is deleted and a folder left by an earlier session never blocks a new one. Readers
    find the old or the new version at any time, unless the columns change.
    """
    # A temporary view of that name would shadow the table; views hold no data.
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "VIEW":  # made by publish_folders
            spark.sql(f"DROP VIEW {name}")
            spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
            return
        if kind != "EXTERNAL":
            raise ValueError(f"table {name} exists and is {kind}; it is not replaced")
        if spark.table(name).schema == (schema or spark.read.parquet(path).schema):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def publish_folders(
    spark: SparkSession, name: str, folders: Sequence[str], columns: Sequence[str], location: str | None = None
) -> None:
    """Make the rows of several Parquet folders the current table ``name``, without a copy.

    The table is a view of the folders, replaced in one step. With ``location`` the list of
    folders is the newest version there.
    """
    if location is not None:
        parts = spark.createDataFrame([(list(folders), list(columns))], f"{_FOLDERS} array<string>, columns array<string>")
        write_version(parts, os.path.join(location, name))
        read_table(spark, name, location).createOrReplaceTempView(name)
        return
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")  # its files stay
    # One pattern for all of them: what they begin with, and the rest of each.
    shared = os.path.commonprefix([os.path.dirname(f) + "/" for f in folders])
    shared = shared[: shared.rindex("/") + 1]
    paths = shared + "{" + ",".join(f.removeprefix(shared) for f in folders) + "}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{paths}`")


def replace_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Replace table ``name`` with ``df``.

    Each publication is a new Parquet version under ``<root>/<name>``; older
    versions are left for the owner to expire. Without ``location`` the root is
    under the warehouse folder and ``name`` becomes an external catalog table of
    the current database; with ``location`` the root is that folder and ``name``
    a temporary view.
    """
    spark = df.sparkSession
    path = write_version(df, os.path.join(location or tables_root(spark), name))
    publish(spark, name, path, location)


def append_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Add the rows of ``df`` to table ``name``, which keeps all earlier ones."""
    path = os.path.join(location or tables_root(df.sparkSession), name, "all")
    df.write.mode("append").parquet(path)
    publish(df.sparkSession, name, path, location)


def read_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`."""
    if location is None:
        return spark.table(name)
    path = latest_version(spark, os.path.join(location, name))
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {location}")
    table = spark.read.parquet(path)
    if table.columns[0] == _FOLDERS:
        parts = table.first()
        table = spark.read.parquet(*parts[_FOLDERS]).select(*parts["columns"])
    return table


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run ad-hoc Spark SQL over the published tables, with named parameters."""
    return spark.sql(text, args=args) if args else spark.sql(text)


# JDBC: the primary key each star table gets once written.
JDBC_PRIMARY_KEYS = {
    "dim_product": ("subscription_id", "plan"),
    "fct_transaction": ("transaction_id",),
    "dim_user": ("customer_id",),
}


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    name: str,
    properties: dict | None = None,
    primary_key: tuple[str, ...] | None = None,
    create_table_column_types: str | None = None,
) -> None:
    """Replace table ``name`` in an external database and declare its primary key.

    Rows are written in parallel by Spark's JDBC sink. Afterwards the key columns
    are declared ``NOT NULL`` and the key is added with ``ALTER TABLE`` through the
    JDBC driver; the load fails if the data breaks the key.
    """
    props = dict(properties or {})
    w = df.write.mode("overwrite")
    if create_table_column_types:
        w = w.option("createTableColumnTypes", create_table_column_types)
    w.jdbc(url, name, properties=props)
    if primary_key:
        for c in primary_key:
            # Key columns must be NOT NULL; the statement differs between databases.
            _execute_first(df.sparkSession, url, props, [
                f"ALTER TABLE {name} ALTER COLUMN {_quote(c)} SET NOT NULL",
                f"ALTER TABLE {name} ALTER COLUMN {_quote(c)} NOT NULL",
                f"ALTER TABLE {name} MODIFY {_quote(c)} VARCHAR(255) NOT NULL",
            ])
        _execute_jdbc(df.sparkSession, url, props,
                      f"ALTER TABLE {name} ADD PRIMARY KEY ({', '.join(_quote(c) for c in primary_key)})")


def _execute_first(spark: SparkSession, url: str, props: dict, statements: list[str]) -> None:
    """Run the first of ``statements`` the database accepts."""
    errors = []
    for st in statements:
        try:
            _execute_jdbc(spark, url, props, st)
            return
        except Exception as exc:
            errors.append(f"{st}: {exc}")
    raise RuntimeError("no variant accepted: " + "; ".join(e[:200] for e in errors))


def _quote(identifier: str) -> str:
    """Standard SQL quoting, matching the quoted column names Spark creates."""
    return '"' + identifier.replace('"', '""') + '"'


def _execute_jdbc(spark: SparkSession, url: str, props: dict, statement: str) -> None:
    """Run one DDL statement through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()
