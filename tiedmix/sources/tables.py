"""Opening tables by name: catalog tables or parquet folders, checked before any job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SMALL_ROWS = 1_000_000


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_path(name: str) -> bool:
    return "/" in name or ":" in name


def table_exists(spark: SparkSession, name: str | None) -> bool:
    if not name:
        return False
    if is_path(name):
        return _path_exists(spark, name)
    return spark.catalog.tableExists(name)


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table, or a parquet folder when the name is a path; ``ValueError`` if missing."""
    if not table_exists(spark, name):
        raise ValueError(f"table {name!r} does not exist")
    if not is_path(name):
        return spark.table(name)
    replaced = versions(spark, name)
    return spark.read.parquet(f"{name}/v={replaced[-1]:06d}" if replaced else name)


def require_columns(df: DataFrame, columns, table: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} has no column {missing[0]!r}")


def check_output_name(name) -> None:
    """An output table name must be a non-empty string other than 'null'."""
    if name is None or not str(name).strip() or str(name).strip().lower() == "null":
        raise ValueError("output table name must be given")


def require_free(spark: SparkSession, name: str, overwrite: bool = False) -> None:
    """Fail if a result may not be written under ``name``; call it before the work that makes the result."""
    if not table_exists(spark, name):
        return
    if not overwrite:
        raise ValueError(f"table {name!r} exists; pass overwrite=True to replace it")
    if not is_path(name):
        _catalog_details(spark, name)


def _catalog_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Where a catalog table's files are; fails for tables whose files another folder cannot replace."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    details = {r.col_name: r.data_type for r in rows}
    if details.get("Provider", "").lower() != "parquet" or "# Partition Information" in details:
        raise ValueError(f"catalog table {name!r} is not an unpartitioned parquet table; drop or rename it first")
    return details


def _replace_catalog_table(df: DataFrame, name: str) -> None:
    """Write the new content beside the old and point the table to it in one step.

    Readers see the old or the new content, and a failed write leaves the table as it was. The old
    files stay where they are.
    """
    spark = df.sparkSession
    current = spark.table(name)
    if [(f.name, f.dataType) for f in current.schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"the new content does not have the columns of table {name!r}")
    folder = f"{_catalog_details(spark, name)['Location'].rstrip('/')}.{new_attempt()}"
    df.write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def write_table(df: DataFrame, name: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` under a path or catalog name; an existing table is replaced only on request.

    Nothing is deleted. A folder gets its replacement as a new version inside it, and ``open_table``
    reads the newest complete one. A catalog table is pointed to a new folder.
    """
    spark = df.sparkSession
    require_free(spark, name, overwrite)
    writer = df.write.mode("errorifexists")
    if is_path(name):
        writer.parquet(f"{name}/v={next_version(spark, name):06d}" if table_exists(spark, name) else name)
    elif table_exists(spark, name):
        _replace_catalog_table(df, name)
    else:
        writer.format("parquet").saveAsTable(name)
    return open_table(spark, name)


def small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """A table of a few short columns, marked for broadcast while it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def versions(spark: SparkSession, table_path: str, committed_only: bool = True) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and (not committed_only
                                      or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            out.append(int(name[2:]))
    return sorted(out)


def next_version(spark: SparkSession, table_path: str) -> int:
    """A version number no folder uses yet, so a failed earlier save is never overwritten."""
    v = versions(spark, table_path, committed_only=False)
    return (v[-1] + 1) if v else 1


def new_attempt() -> str:
    """A fresh tag for one write attempt; attempts never overwrite each other."""
    import uuid

    return uuid.uuid4().hex[:12]


def committed_children(spark: SparkSession, folder: str, prefix: str = "") -> dict[str, str]:
    """Completed write attempts under ``folder``: key -> child name.

    Children are named ``<prefix><key>.<attempt>`` and count once their ``_SUCCESS`` marker
    exists. When a key was written more than once (a replay after a failure), the smallest
    attempt is chosen, so every reader sees the same single copy and nothing is deleted.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return {}
    chosen: dict[str, str] = {}
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not name.startswith(prefix) or "." not in name[len(prefix):]:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        key = name[len(prefix):].rsplit(".", 1)[0]
        if key not in chosen or name < chosen[key]:
            chosen[key] = name
    return chosen


def table_state(df: DataFrame) -> str:
    """A digest of a table's files by name, size and time of change, to notice that its data changed."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{count}:{digest}"
