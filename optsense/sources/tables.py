"""Readers for the quote, phase and underlying tables.

Columns bind by name and are coerced to the fixed layout with ``try_cast``, so a value that
cannot be read becomes NULL instead of failing the job. Parquet input keeps column pruning and
predicate pushdown: a cast to the type the file already has is removed by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from optsense.schema import DEFAULT_PHASES, PHASE_SCHEMA, QUOTE_SCHEMA


def _read(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # Every field as text first; the typed coercion below turns junk into NULL.
        return _csv_reader(spark, False).csv(path)
    return spark.read.format(fmt).load(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitive), coerced with ``try_cast``.

    Missing columns become typed NULLs; extra columns are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(F.col(source).cast("string").alias(field.name))
        else:
            cols.append(F.col(source).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_quotes(spark: SparkSession, path: str, fmt: str | None = None, by_position: bool = False) -> DataFrame:
    """The raw quote table in its fixed 34-column layout, every stored row kept.

    Columns are bound by name; a table that has none of the expected names is an error. With
    ``by_position`` names are ignored and the first column is the layout's first, and so on.
    """
    rows = _read(spark, path, fmt)
    names = [f.name for f in QUOTE_SCHEMA.fields]
    if by_position:
        rows = rows.toDF(*names[:len(rows.columns)], *(f"_extra{i}" for i in range(len(names), len(rows.columns))))
    elif not {n.lower() for n in names} & {c.lower() for c in rows.columns}:
        raise ValueError(f"{path} has no column of the quote layout; read it by position if only the names differ")
    return conform(rows, QUOTE_SCHEMA)


def scan_phases(spark: SparkSession, path: str | None = None, fmt: str | None = None) -> DataFrame:
    """The market phase calendar; the built-in 2020-2022 calendar when no path is given."""
    if path is None:
        rows = [(n, s, e) for n, s, e in DEFAULT_PHASES]
        return spark.createDataFrame(rows, "PHASE string, START_DATE string, END_DATE string").select(
            "PHASE", F.to_date("START_DATE").alias("START_DATE"), F.to_date("END_DATE").alias("END_DATE")
        )
    return conform(_read(spark, path, fmt), PHASE_SCHEMA)


def scan_underlyings(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return _read(spark, path, fmt)


# Readers map an unquoted empty field (how NULL is written) to NULL through this marker, so a
# quoted empty field ("", an empty string) stays an empty string instead of turning into NULL.
_NULL_MARKER = "\u0000"


def _csv_reader(spark: SparkSession, infer: bool):
    return (
        spark.read.option("header", True)
        .option("inferSchema", infer)
        .option("nullValue", _NULL_MARKER)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reload an exported headered text table, inferring column types and dates from the text."""
    return _csv_reader(spark, True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reload an exported headered text table with known column types, binding by name."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return conform(_csv_reader(spark, False).csv(path), schema)
