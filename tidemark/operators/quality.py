"""Data-quality checks: constraint violations, duplicate keys, dangling references, count gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Required columns are missing."""


class CountGateError(RuntimeError):
    """An expected count is out of bounds, so the guarded write must not happen."""


def _violations(df: DataFrame, table: str, rules: list[tuple[str, object]]) -> DataFrame:
    """One pass over ``df``: ``(table_name, rule, violations)`` for each named predicate."""
    agg = df.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, pred) in enumerate(rules)])
    stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)") \
        .select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint"))


def not_null_rules(columns) -> list:
    return [(f"{c}_not_null", F.col(c).isNull()) for c in columns]


def range_rules(bounds: dict) -> list:
    """``{column: (low, high)}``; a NULL value breaks only the not-NULL rule."""
    return [(f"{c}_range", F.col(c).isNotNull() & ~F.col(c).between(lo, hi)) for c, (lo, hi) in bounds.items()]


DATE_RANGES = {"quarter": (1, 4), "month": (1, 12), "day": (1, 31), "day_of_week": (0, 6),
               "week_of_year": (1, 53)}


def check_constraints(instruments: DataFrame, date_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations of the warehouse NOT NULL and range constraints, 0 included."""
    return (_violations(instruments, "instruments", not_null_rules(["ticker", "is_benchmark", "valid_from"]))
            .unionByName(_violations(date_dim, "date_dimension",
                                     not_null_rules(date_dim.columns) + range_rules(DATE_RANGES)))
            .unionByName(_violations(fact, "price_fact",
                                     not_null_rules(["ticker_sk", "date_sk", "trade_date", "source"]))))


def _key_text(c: str, dtype) -> F.Column:
    if dtype.typeName() == "timestamp":
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    return F.col(c).cast("string")


def duplicate_key_values(df: DataFrame, table: str, keys) -> DataFrame:
    """Key values held by more than one row; rows with a NULL key column never count."""
    keys = list(keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    g = df.where(cond).groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    return g.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_name"),
                    F.concat_ws("|", *[_key_text(k, types[k]) for k in keys]).alias("key_value"),
                    F.col("rows").cast("bigint"))


def check_unique(tables: list[tuple[str, DataFrame, list]]) -> DataFrame:
    """Duplicates of each ``(table_name, df, keys)`` in turn."""
    out = None
    for table, df, keys in tables:
        d = duplicate_key_values(df, table, keys)
        out = d if out is None else out.unionByName(d)
    return out


def check_references(fact: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose ticker or date key has no dimension row."""
    cols = ["price_sk", "ticker_sk", "date_sk"]
    no_ticker = fact.join(dim_ticker.select("ticker_sk").distinct(), "ticker_sk", "left_anti") \
        .select(*cols).withColumn("missing", F.lit("ticker"))
    no_date = fact.join(F.broadcast(dim_date.select("date_sk")), "date_sk", "left_anti") \
        .select(*cols).withColumn("missing", F.lit("date"))
    return no_ticker.unionByName(no_date).select("price_sk", "missing", "ticker_sk", "date_sk")


def observed(df: DataFrame, name: str, expr) -> DataFrame:
    """One check row ``(check_name, observed)`` from one aggregate expression over ``df``."""
    return df.agg(expr.cast("bigint").alias("observed")).select(F.lit(name).alias("check_name"), "observed")


def count_checks(observations: list[DataFrame], bounds: dict) -> DataFrame:
    """Compare each observed count (rows from :func:`observed`) with its inclusive bounds."""
    rows = observations[0]
    for o in observations[1:]:
        rows = rows.unionByName(o)
    pairs = []
    for name, (lo, hi) in bounds.items():
        pairs += [F.lit(name), F.array(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))]
    b = F.create_map(*pairs)[F.col("check_name")]
    return rows.select("check_name", "observed", b[0].alias("lower"), b[1].alias("upper")) \
        .withColumn("passed", F.col("observed").between(F.col("lower"), F.col("upper")))


def gate(checks: DataFrame) -> list:
    """Raise :class:`CountGateError` when any check failed; returns the collected (small) report."""
    rows = checks.collect()
    bad = [r.asDict() for r in rows if not r["passed"]]
    if bad:
        raise CountGateError(f"count checks failed: {bad}")
    return rows


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Fail on missing columns; order and cast to ``schema``; fill column defaults; drop extras."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"missing required columns: {missing}")
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)
