"""Scalar column helpers.  Each returns a Spark ``Column`` built from built-in functions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from tidemark.schemas import PRICE, RETURN

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; anything else (``2025-1-5``, ``2025-02-30``, blank) is NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def to_price(c) -> Column:
    """A landed double rounded half-even to ``decimal(18,6)``; NaN and overflow become NULL."""
    return F.bround(nan_to_null(c), 6).try_cast(PRICE)


def to_return(c) -> Column:
    return F.bround(c, 8).try_cast(RETURN)


def date_key(d) -> Column:
    """``yyyymmdd`` integer key of a date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_sunday0(d) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(col(d)) - 1


def log_ratio(cur, prev) -> Column:
    """``ln(cur / prev)`` on doubles; NULL unless both are positive numbers."""
    cur, prev = col(cur), col(prev)
    ok = (cur > 0) & (prev > 0) & ~F.isnan(cur) & ~F.isnan(prev)
    return F.when(ok, F.log(cur / prev))


def contains_any(columns, keywords) -> Column:
    """True when any lower-cased column (NULL as empty) contains any keyword."""
    tests = [F.lower(F.coalesce(col(c), F.lit(""))).contains(k) for c in columns for k in keywords]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def map_lookup(mapping: dict, key) -> Column:
    """Literal map lookup that yields NULL on a miss."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(key))


def rounded_ratio(num, den, places: int, factor: int = 1) -> Column:
    """``num / den * factor`` of two whole numbers, rounded once, half away from zero, to ``places``.

    Works on whole numbers throughout (``floor((2 n + d) / 2 d)``), so no intermediate quotient is
    rounded.  NULL for a zero or NULL divisor.  Operands have up to 28 digits.
    """
    n, d = col(num).cast("decimal(28,0)"), F.nullif(col(den).cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)"))
    twice = 2 * F.abs(d)
    top = F.abs(n) * F.lit(Decimal(2 * factor * 10 ** places)) + F.abs(d)
    units = ((top - top % twice) / twice).cast("decimal(32,0)")
    return F.when((n < 0) != (d < 0), -units).otherwise(units) * F.lit(Decimal(1).scaleb(-places))


def price_units(c) -> Column:
    """A ``decimal(18,6)`` price, or a sum of them, as a whole number of millionths."""
    return (col(c) * 1_000_000).cast("decimal(28,0)")


def is_json_array(text) -> Column:
    """True when the whole text is one JSON array; false for NULL.

    The parser stops at the end of the first value, so the text is also read as the only element of
    a list and as the value of a field: text after the array breaks one or the other.  An object that
    repeats a key is ambiguous and does not count as valid.
    """
    t = col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    as_value = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    return F.coalesce(F.ltrim(t).startswith("[") & alone & as_value, F.lit(False))


def json_has_list(text, path: str) -> Column:
    """True when the whole text is one JSON value with a list at ``path``; false for NULL.

    A text that was cut off, or that goes on after its value, is not valid.
    """
    t = col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    as_value = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    kind = F.schema_of_variant(F.try_variant_get(as_value, f"$.v{path.removeprefix('$')}", "variant"))
    return F.coalesce(alone & kind.startswith("ARRAY"), F.lit(False))
