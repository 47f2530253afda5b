"""Column expressions shared by the load, the checks and the report.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalstar.sources.tables import FIELD_WIDTHS

# Education description that the report leaves out of its education section.
UNKNOWN_EDUCATION = "Unknown or Not Stated"

# Smallest yearly births total for an area to appear in the report's state section.
STATE_THRESHOLD = 200000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """A name as the load compares it: trailing blanks do not count, all else does."""
    return F.rtrim(col(c))


def is_leap(year) -> Column:
    """Gregorian leap-year flag."""
    y = col(year)
    return (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))


def gender_label(code) -> Column:
    """'M' reads Male, 'F' reads Female; any other code becomes NULL."""
    g = col(code)
    return F.when(g == "M", F.lit("Male")).when(g == "F", F.lit("Female"))


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    x = col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def non_finite(c) -> Column:
    """True when a non-NULL double is NaN or +/- infinity."""
    x = col(c)
    return x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def fifteen_digits(c) -> Column:
    """A double written to 15 significant digits, as decimal text.

    A float prints with 15 significant digits before it is rounded further, so
    a value one ulp below a tie still rounds like the tie.
    """
    x = col(c)
    return F.when(x.isNotNull() & is_finite(x), F.format_string("%.14e", x))


def age_int(c) -> Column:
    """Mean or extreme age as a whole number: 15 digits, then half to even."""
    return F.rint(fifteen_digits(c).cast("double")).cast("int")


def weight_kg(c) -> Column:
    """Weight in grams shown as kilograms with three decimals, half away from zero.

    Values that do not fit DECIMAL(5,3) (99.999 kg and up) come out NULL rather
    than failing the whole report.
    """
    return fifteen_digits(col(c) / 1000).try_cast("decimal(5,3)")


def too_long(c, width: int) -> Column:
    """True when a text value exceeds its width once trailing blanks are removed."""
    return F.char_length(F.rtrim(col(c))) > width


def any_too_long(widths: dict[str, int] = FIELD_WIDTHS) -> Column:
    conds = [F.coalesce(too_long(c, w), F.lit(False)) for c, w in widths.items()]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def any_null(cols) -> Column:
    out = None
    for c in cols:
        cond = col(c).isNull()
        out = cond if out is None else (out | cond)
    return out


def any_non_finite(cols) -> Column:
    out = None
    for c in cols:
        cond = non_finite(c)
        out = cond if out is None else (out | cond)
    return out


#: Bits of each piece of a fraction. Sums of pieces stay within a long for up to 2^33 values.
PIECE = 2**26
#: Larger values, and those that aren't finite, are summed as they are.
LARGEST = 2.0**30


def mean_parts(c) -> dict[str, Column]:
    """A value cut into whole numbers, whose sums depend on neither the order nor the split of the rows."""
    value = col(c)
    fits = F.coalesce(is_finite(value) & (F.abs(value) < LARGEST), F.lit(False))
    whole = F.floor(F.when(fits, value))
    fraction = (value - whole) * PIECE
    high = F.floor(fraction)
    return {"n": value.isNotNull().cast("long"), "whole": whole, "high": high, "low": F.floor((fraction - high) * PIECE),
            "rest": F.when(~fits, value)}


def mean_of_sums(sums: dict[str, Column]) -> Column:
    """The mean from the sums of all :func:`mean_parts`; NULL without values."""
    def part(name: str, unit: int = 1) -> Column:
        return F.coalesce(sums[name].cast("double") / unit, F.lit(0.0))

    total = part("whole") + part("high", PIECE) + part("low", PIECE**2) + part("rest")
    return F.when(sums["n"] > 0, total / sums["n"])


def exact_mean(c) -> Column:
    """Mean that agrees to the last bit however rows are ordered and partitioned."""
    return mean_of_sums({name: F.sum(part) for name, part in mean_parts(c).items()})


def seven_measures(births="births", age="age", weight="weight") -> list[Column]:
    """The report's seven raw aggregates, each skipping NULLs."""
    return [
        F.sum(col(births)).cast("bigint").alias("total"),
        exact_mean(age).alias("_avg_age"),
        F.min(col(age)).alias("_min_age"),
        F.max(col(age)).alias("_max_age"),
        exact_mean(weight).alias("_avg_weight"),
        F.min(col(weight)).alias("_min_weight"),
        F.max(col(weight)).alias("_max_weight"),
    ]


MEASURE_COLUMNS = ["total", "avg_age", "min_age", "max_age", "avg_weight", "min_weight",
                   "max_weight"]


def rounded_measures() -> list[Column]:
    """Round the raw aggregates of :func:`seven_measures` as the report prints them."""
    return [
        F.col("total"),
        age_int("_avg_age").alias("avg_age"),
        age_int("_min_age").alias("min_age"),
        age_int("_max_age").alias("max_age"),
        weight_kg("_avg_weight").alias("avg_weight"),
        weight_kg("_min_weight").alias("min_weight"),
        weight_kg("_max_weight").alias("max_weight"),
    ]


def arrival_order(received="received_at", source="source_file", line="line_no") -> Column:
    """A sortable struct: a row arrives earlier when received earlier, then by file, then line."""
    return F.struct(col(received).alias("r"), col(source).alias("f"), col(line).alias("l"))
