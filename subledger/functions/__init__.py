"""Column expressions shared by the operators, all built from Spark functions."""

from __future__ import annotations

import calendar
import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms longer than this many seconds (about 347 days) are annual.
ANNUAL_PERIOD_THRESHOLD = 30_000_000

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


# --- text -----------------------------------------------------------------

def blank_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_code(c) -> Column:
    """Trim, blank to NULL and upper-case (country and state codes)."""
    return F.upper(blank_to_null(c))


def json_text_field(c, key: str) -> Column:
    """Text of a top-level JSON field: strings as their characters, numbers as
    their JSON text; NULL for JSON null, a missing key, another-case key or an
    unparseable payload."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def read(kind: str) -> Column:
        # Within an array nothing may follow the object.
        whole = F.concat(F.lit("["), _col(c), F.lit("]"))
        return _once(F.from_json(whole, f"array<struct<`{key}`: {kind}>>", strict),
                     lambda objects: F.when(F.size(objects) == 1, objects[0][key]))

    def as_written(text: Column) -> Column:
        # The parser rewrites numbers with a fraction or exponent: 12.50 becomes 12.5.
        numbers = F.regexp_extract_all(_col(c), F.lit(f'"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'))
        same = F.filter(numbers, lambda n: n.try_cast("double") == text.try_cast("double"))
        return F.when(text.contains(".") & read("double").isNotNull(),
                      F.try_element_at(same, F.lit(-1))).otherwise(text)

    return _once(read("string"), as_written)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


# --- money ----------------------------------------------------------------

def cents_to_usd(c) -> Column:
    """Integer cents to an exact two-decimal dollar amount."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


# --- dates ----------------------------------------------------------------

def calendar_date(c) -> Column:
    """Calendar date of a zone-less timestamp (no zone shift)."""
    return F.to_date(_col(c))


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def period_type(c, threshold: int = ANNUAL_PERIOD_THRESHOLD) -> Column:
    """'annual' above the threshold (seconds), otherwise (NULL included) 'monthly'."""
    return F.when(_col(c) > F.lit(int(threshold)), F.lit("annual")).otherwise(
        F.lit("monthly"))


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO string as an evaluation date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def first_of_month(d: _dt.date) -> _dt.date:
    """The first day of ``d``'s month."""
    return d.replace(day=1)


def add_months(d: _dt.date, months: int) -> _dt.date:
    """Same day of month ``months`` later, clamped to the month's last day."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    day = min(d.day, calendar.monthrange(year, month)[1])
    return _dt.date(year, month, day)


def date_lit(d) -> Column:
    """A date literal from a date, datetime or ISO string; a date column stays as it is."""
    return d if isinstance(d, Column) else F.lit(as_date(d))


# --- numbers --------------------------------------------------------------

def clamp_strict(x: Column, low: float, high: float) -> Column:
    """Clamp to [low, high]; NULL stays NULL (Spark's least/greatest skip NULLs)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.lit(low)), F.lit(high)))


def ratio(num, den) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


# --- rows -----------------------------------------------------------------

def first_per_group(df: DataFrame, keys: list[str], order: list,
                    columns: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the one with the smallest ``order`` tuple.

    ``order`` holds column names or expressions; a name that is also an
    output column is carried once. Written as an aggregation of
    ``min(struct(order..., row...))`` with a partial (map-side) step, so a
    hot key is reduced in every task before the shuffle rather than sorted
    whole in one task as a window would. NULL compares as smallest.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    order_fields, source = [], {}
    for i, o in enumerate(order):
        field = f"__o{i}"
        order_fields.append(_col(o).alias(field))
        if isinstance(o, str) and o in columns and o not in source:
            source[o] = field
    payload = [F.col(c) for c in columns if c not in source]
    packed = F.struct(*order_fields, *payload)
    out = df.groupBy(*keys).agg(F.min(packed).alias("__w"))
    return out.select(*keys, *[F.col(f"__w.{source.get(c, c)}").alias(c) for c in columns])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def next_on_later_day(anchors: DataFrame, items: DataFrame, key: str, day: str,
                      value: str, out: str) -> DataFrame:
    """For each distinct (key, day) anchor, the smallest item value of the same
    key on a strictly later day.

    ``items`` holds (key, day, value); it is first reduced to its smallest
    value per (key, day). Anchors and items then share one timeline per key,
    sorted by day descending with anchors ahead of items of the same day, and
    a running minimum over the rows ahead of each anchor gives its answer.
    Both sides hold at most one row per key and calendar day, so even a key
    carrying a third of all rows sorts only a few thousand rows in its
    window partition.
    """
    from pyspark.sql import Window

    vtype = items.schema[value].dataType
    per_day = items.groupBy(key, day).agg(F.min(value).alias(value))
    a = (anchors.select(key, day).distinct()
         .select(key, day, F.lit(0).alias("__kind"), F.lit(None).cast(vtype).alias(value)))
    i = per_day.select(key, day, F.lit(1).alias("__kind"), value)
    ahead = (Window.partitionBy(key).orderBy(F.col(day).desc(), F.col("__kind").asc())
             .rowsBetween(Window.unboundedPreceding, -1))
    best = F.min(F.when(F.col("__kind") == 1, F.col(value))).over(ahead)
    return (a.unionByName(i).withColumn(out, best)
            .filter(F.col("__kind") == 0).select(key, day, out))
