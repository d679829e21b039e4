"""Cleaning: date coercion, completeness and price checks, calendar parts, quarantine and sampling.

A clean quote has a quote date, both bids, both asks and both volumes (none NULL or NaN) and
four non-negative prices. Nothing else is checked: zero or crossed prices, zero volumes, bad
size strings and missing Greeks stay; later steps decide how to treat them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from optsense.functions.columns import parsed_size, present
from optsense.schema import DATE, PRICE_COLUMNS, QUOTE_COLUMNS, REQUIRED_COLUMNS, SYMBOL


def normalize_quote_date(q: DataFrame, column: str = DATE) -> DataFrame:
    """Coerce the quote date to a calendar date, emitted as ``QUOTE_DATE`` in place.

    A date stays as is, text or a timestamp becomes its date, anything unreadable becomes NULL.
    The column is found case-insensitively (``Quote_DATE`` works too); rows are never dropped.
    """
    source = next((c for c in q.columns if c.lower() == column.lower()), None)
    if source is None:
        return q.withColumn(DATE, F.lit(None).cast("date"))
    dtype = q.schema[source].dataType
    c = F.col(source)
    if isinstance(dtype, DateType):
        coerced = c
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        coerced = F.to_date(c)
    elif isinstance(dtype, StringType):
        coerced = c.try_cast("date")
    else:
        coerced = F.lit(None).cast("date")
    return q.select(*[coerced.alias(DATE) if n == source else F.col(n) for n in q.columns])


def _is_float(q: DataFrame, column: str) -> bool:
    return q.schema[column].dataType.typeName() in ("float", "double")


def complete(q: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """True when every listed column is present (not NULL, and not NaN for floats)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(c, _is_float(q, c))
    return cond


def valid_prices(columns: Sequence[str] = PRICE_COLUMNS) -> Column:
    """True when every price is >= 0. NULL fails; NaN sorts above all numbers, so it passes."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) >= 0)
    return F.coalesce(cond, F.lit(False))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a NULL (or, for floats, NaN) in any listed column; repeats are kept."""
    return df.filter(complete(df, columns))


def filter_valid_prices(q: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Keep quotes whose call and put bids and asks are all >= 0."""
    return q.filter(valid_prices(columns))


def calendar_parts(q: DataFrame) -> DataFrame:
    """Add ``Year`` and ``Month`` of the quote date (NULL when the date is NULL)."""
    return q.withColumn("Year", F.year(DATE)).withColumn("Month", F.month(DATE))


def is_clean(q: DataFrame) -> Column:
    return complete(q) & valid_prices()


def clean_quotes(q: DataFrame) -> DataFrame:
    """Valid, complete quotes with ``Year`` and ``Month``: the input of every analysis."""
    q = normalize_quote_date(q)
    return calendar_parts(q.filter(is_clean(q)))


def clean_quote_count(q: DataFrame) -> DataFrame:
    """One row: stored rows and clean rows, counted in a single pass."""
    q = normalize_quote_date(q)
    return q.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_clean(q)).alias("clean_rows"),
    )


def current_quotes(clean: DataFrame) -> DataFrame:
    """One quote per contract and day, the latest restatement, with the number of quotes it stands for.

    A quote without a time counts as the earliest. Of several at the latest time the largest row
    wins, column by column, so the result doesn't depend on the order of arrival. Rows are kept
    whole. The maximum is taken before the shuffle too, so repeated deliveries cost one row a task.
    """
    keys = ["UNDERLYING_SYMBOL", DATE, "EXPIRE_DATE", "STRIKE"]
    latest = clean.groupBy(*keys).agg(F.max(F.struct(*QUOTE_COLUMNS)).alias("quote"), F.count(F.lit(1)).alias("n_rows"))
    return latest.select("quote.*", "n_rows")


def underlying_coverage(q: DataFrame, underlyings: DataFrame) -> DataFrame:
    """Per symbol, its quote days against its listing dates and the trading days of the table.

    Trading days are all distinct quote dates. ``missing_days`` lie between a symbol's first and
    last quote, ``late_start_days`` between its listing and first quote, ``early_end_days`` between
    its last quote and delisting; ``outside_days`` have quotes but no listing. The calendar is
    bounded by the table's span of years, so it is sent along as one list.
    """
    quoted = q.where(F.col("QUOTE_DATE").isNotNull()).select("UNDERLYING_SYMBOL", "QUOTE_DATE").distinct()
    calendar = sorted(r["QUOTE_DATE"] for r in quoted.select("QUOTE_DATE").distinct().collect())
    days = F.array(*(F.lit(d) for d in calendar)).cast("array<date>")

    def count(condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(days, condition)).cast("long")

    listed = underlyings.select(F.col("SYMBOL").alias("UNDERLYING_SYMBOL"), "LISTING_DATE", "DELISTING_DATE", F.lit(True).alias("known"))
    spans = quoted.groupBy("UNDERLYING_SYMBOL").agg(F.array_sort(F.collect_set("QUOTE_DATE")).alias("dates"))
    symbols = q.select("UNDERLYING_SYMBOL").distinct().join(spans, "UNDERLYING_SYMBOL", "left")
    rows = listed.join(symbols, "UNDERLYING_SYMBOL", "full").withColumns({
        "first_quote_date": F.get("dates", F.lit(0)), "last_quote_date": F.element_at("dates", -1),
        "quote_days": F.coalesce(F.size(F.coalesce("dates", F.array().cast("array<date>"))), F.lit(0)).cast("long"),
    })
    first, last, start, end = (F.col(c) for c in ("first_quote_date", "last_quote_date", "LISTING_DATE", "DELISTING_DATE"))
    has_quotes = first.isNotNull()
    is_listed = has_quotes & F.col("known")
    return rows.select(
        "UNDERLYING_SYMBOL", "LISTING_DATE", "DELISTING_DATE", "first_quote_date", "last_quote_date", "quote_days",
        F.when(has_quotes, count(lambda d: (d >= first) & (d <= last)) - F.col("quote_days")).alias("missing_days"),
        F.when(is_listed, count(lambda d: (d >= start) & (d < first))).alias("late_start_days"),
        F.when(is_listed, count(lambda d: (d > last) & (end.isNull() | (d <= end)))).alias("early_end_days"),
        F.when(is_listed, F.size(F.filter("dates", lambda d: (d < start) | F.coalesce(d > end, F.lit(False)))).cast("long"))
        .alias("outside_days"),
    )


def rejection_reason(q: DataFrame) -> Column:
    """'incomplete', else 'negative_price', else NULL for a clean quote."""
    return F.when(~complete(q), F.lit("incomplete")).when(~valid_prices(), F.lit("negative_price"))


def quarantine_invalid_quotes(q: DataFrame) -> DataFrame:
    """The stored rows that cleaning rejects, unchanged, each with its ``reason``."""
    q = normalize_quote_date(q)
    return q.withColumn("reason", rejection_reason(q)).filter(F.col("reason").isNotNull())


def write_clean_and_rejected(q: DataFrame, path: str) -> tuple[str, str]:
    """Split quotes into ``path/status=clean`` and ``path/status=rejected`` in one pass.

    The rejected part carries ``reason``; both parts keep every column and every repeat.
    """
    q = normalize_quote_date(q)
    reason = rejection_reason(q)
    tagged = q.withColumn("reason", reason).withColumn(
        "status", F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(path)
    return f"{path}/status=clean", f"{path}/status=rejected"


def sample_quotes(q: DataFrame, fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row (each repeat too) kept with ``fraction``.

    The same input, seed and partition layout give the same sample.
    """
    return q.sample(withReplacement=False, fraction=fraction, seed=seed)


def quote_validation_report(quotes: DataFrame) -> DataFrame:
    """Per underlying: raw, clean and rejected counts, unreadable sizes and two-price days.

    Two partial aggregates: per (underlying, day), then per underlying.
    """
    q = normalize_quote_date(quotes)
    reason = rejection_reason(q)
    clean = reason.isNull()
    sized = q.withColumn("C_SIZE_NUM", parsed_size("C_SIZE")).withColumn(
        "P_SIZE_NUM", parsed_size("P_SIZE")
    )
    price = F.when(clean, F.col("UNDERLYING_LAST"))
    per_day = sized.groupBy(SYMBOL, DATE).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(reason == "incomplete").alias("incomplete_rows"),
        F.count_if(reason == "negative_price").alias("negative_price_rows"),
        F.count_if(clean & F.col("C_SIZE_NUM").isNull()).alias("bad_call_size"),
        F.count_if(clean & F.col("P_SIZE_NUM").isNull()).alias("bad_put_size"),
        F.min(price).alias("_lo"),
        F.max(price).alias("_hi"),
    )
    two_prices = F.col("_lo").isNotNull() & (F.col("_lo") != F.col("_hi"))
    counts = ["raw_rows", "clean_rows", "incomplete_rows", "negative_price_rows", "bad_call_size", "bad_put_size"]
    return per_day.groupBy(SYMBOL).agg(
        *[F.sum(c).cast("long").alias(c) for c in counts],
        F.count_if(two_prices).cast("long").alias("multi_price_days"),
    )
