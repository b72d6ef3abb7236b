"""Schema-checked table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailmetrics.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A required column is missing or has a type that cannot stand for the declared one."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(actual, _INTEGRAL)
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return (actual.scale <= declared.scale
                    and actual.precision - actual.scale <= declared.precision - declared.scale)
        return isinstance(actual, _INTEGRAL)
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.StringType):
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema``; cast declared columns, keep the rest as they are."""
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        found = actual.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found.dataType, field.dataType):
            problems.append(f"column {field.name} is {found.dataType.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    declared = {f.name.lower(): f for f in schema.fields}
    columns = []
    for f in df.schema.fields:
        want = declared.get(f.name.lower())
        if want is None:
            columns.append(F.col(f"`{f.name}`"))
        elif f.dataType == want.dataType and f.name == want.name:
            columns.append(F.col(f"`{f.name}`"))
        else:
            columns.append(F.col(f"`{f.name}`").cast(want.dataType).alias(want.name))
    return df.select(*columns)


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               name: str | None = None) -> DataFrame:
    """Read a Parquet table at ``path`` and conform it to ``schema`` when one is given."""
    df = spark.read.parquet(path)
    return conform(df, schema, name or path) if schema is not None else df


def load_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Load ``<data_dir>/<name>.parquet`` for each name, with declared schemas where known."""
    names = names or list(SCHEMAS)
    base = data_dir.rstrip("/")
    return {n: scan_table(spark, f"{base}/{n}.parquet", SCHEMAS.get(n), n) for n in names}
