"""Writers: headered CSV folders, a single-file export and classifier predictions.

Every writer replaces the target folder's content (Spark's overwrite mode), so rerunning a job
after a failure leaves exactly one complete copy of its output. Array and vector columns are
never written to text; predictions carry the positive-class probability as a plain double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _csv(df: DataFrame):
    """A headered CSV writer in overwrite mode that keeps text exactly (no trimming)."""
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _text_safe(df: DataFrame) -> DataFrame:
    keep = [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, (ArrayType, MapType, StructType))
        and f.dataType.typeName() != "vector"
    ]
    return df.select(*keep)


def export_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> str:
    """Write ``columns`` (default: all plain columns) as headered CSV, replacing ``path``."""
    out = df.select(*columns) if columns else df
    _csv(_text_safe(out)).csv(path)
    return path


def export_sorted_csv(df: DataFrame, path: str, order: Sequence[str]) -> str:
    """Write headered CSV whose part files, read in name order, are sorted by ``order``."""
    _csv(_text_safe(df).orderBy(*order)).csv(path)
    return path


def export_single_csv(df: DataFrame, path: str) -> str:
    """Write a table (a sample, a report) as exactly one headered CSV data file.

    The single file is the feature, so one task writes it. ``repartition(1)`` (not
    ``coalesce(1)``) keeps everything upstream (scan, cleaning, sampling) spread over all tasks
    and moves only the rows to be written to that one writer.
    """
    _csv(_text_safe(df).repartition(1)).csv(path)
    return path


def positive_probability(scored: DataFrame, column: str = "probability") -> DataFrame:
    """Replace a class-probability vector with the class-1 probability as a double."""
    if scored.schema[column].dataType.typeName() in ("double", "float"):
        return scored
    return scored.withColumn(column, vector_to_array(F.col(column)).getItem(1))


def export_predictions(
    scored: DataFrame,
    path: str,
    label: str,
    keys: Sequence[str] = ("UNDERLYING_SYMBOL", "QUOTE_DATE"),
) -> str:
    """Write keys, label, predicted class and positive-class probability as headered CSV."""
    flat = positive_probability(scored)
    return export_csv(flat, path, [*keys, label, "prediction", "probability"])
