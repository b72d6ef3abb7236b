"""Writers: new-folder table writes, staging, completion markers and appends.

Parquet folders cannot be changed in place, and overwriting a folder that the
same plan reads destroys it. Every writer here therefore writes to a folder the
caller names and refuses one that the plan itself reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMPLETE"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, folder: str, name: str = MARKER, text: str = "") -> None:
    """Create the small file ``folder/name`` that tells readers the folder is complete."""
    p, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}")
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def has_marker(spark: SparkSession, folder: str, name: str = MARKER) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{name}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _input_folders(df: DataFrame) -> list[str]:
    """The folders and files that the plan's scans name, without listing what is in them."""
    leaves, found = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(k).toUri().getPath() for k in range(roots.size())]
    return found


def _refuse_self_overwrite(df: DataFrame, path: str) -> None:
    target = _hadoop_path(df.sparkSession, path)[0].toUri().getPath().rstrip("/")
    if any(f"{source.rstrip('/')}/".startswith(f"{target}/") for source in _input_folders(df)):
        raise ValueError(f"refusing to write {path}: the plan reads from it")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", marker: bool = True) -> None:
    """Write ``df`` as Parquet to ``path`` and add a completion marker after it."""
    _refuse_self_overwrite(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if marker:
        write_marker(df.sparkSession, path)


def read_table(spark: SparkSession, path: str, require_marker: bool = True) -> DataFrame:
    """Read a table written by :func:`write_table`; refuse one whose marker is missing."""
    if require_marker and not has_marker(spark, path):
        raise FileNotFoundError(f"{path} has no completion marker")
    return spark.read.parquet(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` at ``path`` and read it back.

    The staged copy is a snapshot: later changes to the tables ``df`` was built
    from cannot alter it, which ``cache()`` does not promise. It is committed once;
    a rerun reads the snapshot taken first.
    """
    return write_once(df, path)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Union rows that may name only some of ``target``'s columns; missing ones are NULL."""
    missing = [f for f in target.schema.fields if f.name not in rows.columns]
    filled = rows.select(*rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    return target.unionByName(filled.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]))


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small marker file (Spark's readers skip names starting with '_')."""
    jvm = spark.sparkContext._jvm
    p, fs = _hadoop_path(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return (line or "").strip()


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Commit ``df`` to ``path`` exactly once and return the committed table.

    Each attempt writes into its own ``attempt=<id>`` folder; the completion marker,
    written last, names the attempt that counts. A rerun after a stop finds no marker,
    writes a new attempt and never reads the unfinished one, so no row is duplicated;
    a rerun after success returns the committed table unchanged.
    """
    import uuid

    spark = df.sparkSession
    folder = path.rstrip("/")
    if not has_marker(spark, folder):
        _refuse_self_overwrite(df, folder)
        attempt = f"attempt={uuid.uuid4().hex}"
        write_table(df, f"{folder}/{attempt}", partition_by=partition_by, marker=False)
        write_marker(spark, folder, text=attempt)
    # A partitioned table without rows has no file to tell its columns. Partition columns come
    # back last; restore the written column order.
    return spark.read.schema(df.schema).parquet(committed_path(spark, folder)).select(*df.columns)


def committed_path(spark: SparkSession, path: str) -> str | None:
    """The attempt folder a :func:`write_once` marker names, or None if not committed."""
    folder = path.rstrip("/")
    if not has_marker(spark, folder):
        return None
    return f"{folder}/{read_marker(spark, f'{folder}/{MARKER}')}"


def write_tables_once(frames: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Commit several tables under one folder with a single marker written last.

    There is no transaction across tables; readers treat the folder as present only
    once the marker exists, and the marker names the attempt that holds all tables.
    """
    import uuid

    spark = next(iter(frames.values())).sparkSession
    folder = path.rstrip("/")
    if not has_marker(spark, folder):
        attempt = f"attempt={uuid.uuid4().hex}"
        for name, df in frames.items():
            write_table(df, f"{folder}/{attempt}/{name}", marker=False)
        write_marker(spark, folder, text=attempt)
    base = committed_path(spark, folder)
    return {name: spark.read.parquet(f"{base}/{name}") for name in frames}
