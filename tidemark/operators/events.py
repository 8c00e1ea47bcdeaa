"""Event-day operators: landed event documents to silver rows and the daily conflict fact.

The daily fact is one aggregation by folder day (partial and final) over significant
events, followed by a join to the day spine of the range.  Its result has at most one row
per day of the range, a bound known from the parameters, so it is broadcast to the spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.functions.columns import contains_any, is_json_array, iso_date, map_lookup
from tidemark.operators.calendar import day_spine

# Event categories accepted from the model, with their dimension keys and fact column prefixes.
CATEGORY_KEYS = {
    "military_conflict": 1,
    "sanctions": 2,
    "security_incidents": 3,
    "nuclear_diplomacy": 4,
    "diplomatic_shifts": 5,
}
CATEGORY_PREFIX = {
    "military_conflict": "military",
    "sanctions": "sanctions",
    "security_incidents": "security",
    "nuclear_diplomacy": "nuclear",
    "diplomatic_shifts": "diplomatic",
}
# Watched waterways: a location or summary containing one of these sets the keyword flag.
KEYWORDS = ["hormuz", "strait", "persian gulf", "red sea"]

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2026-12-31"

EVENT_FIELDS = ["event_category", "event_summary", "severity", "date_confidence", "actors", "location",
                "description", "source_hint", "url_hash", "ingest_period"]

# Fact column order of the daily conflict fact.
FACT_COLUMNS = ["event_date", "event_count", "max_severity", "avg_severity", "has_conflict",
                "top_event_summary", "top_event_category", "category_sk", "severity_sk",
                "sanctions_count", "military_count", "security_count", "nuclear_count", "diplomatic_count",
                "sanctions_max_sev", "military_max_sev", "security_max_sev", "nuclear_max_sev",
                "diplomatic_max_sev", "hormuz_flag", "approximate_count"]


def choose_documents(event_days: DataFrame) -> DataFrame:
    """Keep one document per ``(topic, event_date)``: latest ``landed_at``, then greatest ``doc_id``.

    A single aggregation with ``max_by``; superseded landings are dropped map-side.
    """
    doc = F.struct("doc_id", "topic", "event_date", "landed_at", "event_count", "events")
    return (event_days.groupBy("topic", "event_date")
            .agg(F.max_by(doc, F.struct("landed_at", "doc_id")).alias("d"))
            .select("d.*"))


def explode_events(docs: DataFrame) -> DataFrame:
    """One row per event of the given documents, with ``event_pos`` and ``day`` (the folder date)."""
    x = docs.select("doc_id", "topic", iso_date("event_date").alias("day"), "landed_at", "event_count",
                    F.posexplode("events").alias("event_pos", "e"))
    return x.select("doc_id", "topic", "day", "landed_at", "event_count",
                    F.col("event_pos").cast("int").alias("event_pos"),
                    F.col("e.event_date").alias("event_date"),
                    *[F.col(f"e.{c}").alias(c) for c in EVENT_FIELDS])


def landed_events(event_days: DataFrame, start=None, end=None) -> DataFrame:
    """Events of the chosen documents, optionally bounded by folder day (inclusive)."""
    src = event_days
    day = iso_date("event_date")
    if start is not None:
        src = src.where(day >= F.lit(str(start)).cast("date"))
    if end is not None:
        src = src.where(day <= F.lit(str(end)).cast("date"))
    return explode_events(choose_documents(src))


def is_significant(event: Column | None = None) -> Column:
    """Not of approximate date (NULL confidence counts as exact) and severity above 1.

    Reads the columns of a row, or the fields of ``event``.
    """
    confidence, severity = (F.col(c) if event is None else event[c] for c in ("date_confidence", "severity"))
    return ~confidence.eqNullSafe("approximate") & (severity > 1)


def significant_events(events: DataFrame) -> DataFrame:
    return events.where(is_significant())


def keyword_flag() -> Column:
    return contains_any(["location", "event_summary"], KEYWORDS)


def _pivot_aggs():
    aggs = []
    for cat, prefix in CATEGORY_PREFIX.items():
        aggs.append(F.count_if(F.col("event_category") == cat).alias(f"{prefix}_count"))
    for cat, prefix in CATEGORY_PREFIX.items():
        aggs.append(F.coalesce(F.max(F.when(F.col("event_category") == cat, F.col("severity"))), F.lit(0))
                    .alias(f"{prefix}_max_sev"))
    return aggs


def _top_agg() -> Column:
    # Greatest severity; ties to the smallest topic, then the smallest list position.
    return F.min_by(F.struct("event_summary", "event_category"),
                    F.struct(-F.col("severity"), F.col("topic"), F.col("event_pos"))).alias("top")


def daily_stats(events: DataFrame) -> DataFrame:
    """Per folder day over all given events: count, max and mean severity, flags, approximate count."""
    return (events.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count("*").alias("event_count"),
        F.max("severity").alias("max_severity"),
        F.bround(F.avg("severity"), 2).alias("avg_severity"),
        (F.count("*") > 0).alias("has_conflict"),
        F.bool_or(keyword_flag()).alias("hormuz_flag"),
        F.count_if(F.col("date_confidence") == "approximate").alias("approximate_count")))


def category_pivot(events: DataFrame) -> DataFrame:
    """Per folder day, count and maximum severity of significant events in each category."""
    sig = significant_events(events).where(F.col("day").isNotNull())
    order = [f"{p}_count" for p in CATEGORY_PREFIX.values()] + [f"{p}_max_sev" for p in CATEGORY_PREFIX.values()]
    return sig.groupBy("day").agg(*_pivot_aggs()).select("day", *order)


def top_event(events: DataFrame) -> DataFrame:
    """Per folder day, the most severe significant event and its category key."""
    sig = significant_events(events).where(F.col("day").isNotNull())
    agg = sig.groupBy("day").agg(_top_agg(), F.max("severity").alias("max_severity"))
    return agg.select(
        "day", F.coalesce(F.col("top.event_summary"), F.lit("")).alias("top_event_summary"),
        F.coalesce(F.col("top.event_category"), F.lit("")).alias("top_event_category"),
        map_lookup(CATEGORY_KEYS, F.col("top.event_category")).cast("tinyint").alias("category_sk"),
        F.col("max_severity").try_cast("tinyint").alias("severity_sk"))


def significant_daily(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """All statistics of significant events per folder day in range, in one aggregation."""
    sig = significant_events(events).where(
        F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    return sig.groupBy("day").agg(
        F.count("*").alias("event_count"),
        F.max("severity").alias("max_severity"),
        F.bround(F.avg("severity"), 2).alias("avg_severity"),
        F.bool_or(keyword_flag()).alias("hormuz_flag"),
        _top_agg(),
        *_pivot_aggs())


def conflict_daily(spark: SparkSession, events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The daily conflict fact: one row per day of the range, quiet days with defaults."""
    daily = significant_daily(events, start, end).withColumnRenamed("day", "event_date")
    spine = day_spine(spark, start, end, "event_date")
    # At most one aggregated row per day of the range: a bound fixed by the parameters.
    j = spine.join(F.broadcast(daily), "event_date", "left")
    has = F.col("event_count").isNotNull()
    zero = F.lit(0)

    def z(c, t):
        return F.coalesce(F.col(c), zero).try_cast(t)  # NULL if it does not fit

    cols = [
        F.col("event_date"),
        z("event_count", "bigint").alias("event_count"),
        z("max_severity", "tinyint").alias("max_severity"),
        F.coalesce(F.col("avg_severity"), F.lit(0.0)).cast("double").alias("avg_severity"),
        has.alias("has_conflict"),
        F.when(has, F.coalesce(F.col("top.event_summary"), F.lit(""))).otherwise(F.lit("")).alias("top_event_summary"),
        F.when(has, F.coalesce(F.col("top.event_category"), F.lit(""))).otherwise(F.lit(""))
         .alias("top_event_category"),
        map_lookup(CATEGORY_KEYS, F.col("top.event_category")).cast("tinyint").alias("category_sk"),
        F.col("max_severity").try_cast("tinyint").alias("severity_sk"),
    ]
    for p in ["sanctions", "military", "security", "nuclear", "diplomatic"]:
        cols.append(z(f"{p}_count", "bigint").alias(f"{p}_count"))
    for p in ["sanctions", "military", "security", "nuclear", "diplomatic"]:
        cols.append(z(f"{p}_max_sev", "tinyint").alias(f"{p}_max_sev"))
    cols += [F.coalesce(F.col("hormuz_flag"), F.lit(False)).alias("hormuz_flag"),
             F.lit(0).cast("bigint").alias("approximate_count")]
    return j.select(*cols)


def fill_quiet_days(spark: SparkSession, events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every day of the range with a quiet flag; quiet days get zero counts and empty texts."""
    fact = conflict_daily(spark, events, start, end)
    return fact.select("event_date", (~F.col("has_conflict")).alias("quiet"), "event_count",
                       "top_event_summary", "category_sk")


def _actors_text(c: Column) -> Column:
    """A JSON list of names joined by ``", "``; any other text unchanged; NULL as empty."""
    as_list = F.when(is_json_array(c),
                     F.from_json(c, "array<string>", {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}))
    return F.coalesce(F.array_join(as_list, ", "), c, F.lit(""))


def silver_events(events: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Silver events: rows with a valid own date, text defaults filled, actors joined.

    ``also`` names further columns of ``events`` to keep.

    ``year`` and ``month`` are those of the folder day, the month whose documents the row
    was read from, so rebuilding a month rewrites exactly one silver partition.
    """
    own = iso_date("event_date")
    kept = events.withColumn("_own", own).where(F.col("_own").isNotNull())
    texts = ["event_category", "event_summary", "date_confidence"]
    tail = ["location", "description", "source_hint", "url_hash", "ingest_period"]
    return kept.select(
        "doc_id", "event_pos", F.col("_own").alias("event_date"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in texts],
        F.coalesce("severity", F.lit(0)).try_cast("tinyint").alias("severity"),  # NULL if it does not fit
        _actors_text(F.col("actors")).alias("actors"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in tail],
        F.year("day").alias("year"), F.month("day").alias("month"), *also)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row for each date and exact summary of silver events, with its reports and their topics counted.

    Category and severity come from the most severe report, then from the smallest ``doc_id`` and
    list position; a severity that silver cannot hold counts least.
    """
    best = F.max(F.struct("severity", (-F.col("doc_id")).alias("doc"), (-F.col("event_pos")).alias("pos"), "event_category"))
    # By topic first, so that an event reported over and over is counted where its reports lie.
    by_topic = silver_events(events, ("topic",)).groupBy("event_date", "event_summary", "topic").agg(F.count("*").alias("reports"), best.alias("best"))
    found = by_topic.groupBy("event_date", "event_summary").agg(
        F.sum("reports").alias("reports"), F.count("topic").alias("topics"), F.max("best").alias("best"))
    category_sk = map_lookup(CATEGORY_KEYS, F.col("best.event_category")).cast("tinyint")
    return found.select("event_date", "event_summary", F.col("best.event_category").alias("event_category"), category_sk.alias("category_sk"),
                        F.col("best.severity").alias("severity"), "reports", "topics")


def date_drift(events: DataFrame) -> DataFrame:
    """Per topic and folder month: events, events dated another day, unreadable own dates."""
    own = iso_date("event_date")
    return (events.where(F.col("day").isNotNull())
            .groupBy("topic", F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.count("*").alias("events"),
                 F.count_if(own.isNotNull() & (own != F.col("day"))).alias("other_day"),
                 F.count_if(own.isNull()).alias("unreadable")))


def layer_report(spark: SparkSession, event_days: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per month: documents read, events in and out of silver, gold days and days with events."""
    docs = choose_documents(event_days).withColumn("day", iso_date("event_date"))
    per_doc = docs.groupBy(F.trunc("day", "month").alias("m")).agg(
        F.count("*").alias("documents"),
        F.sum(F.coalesce(F.size("events"), F.lit(0))).alias("events_in"))
    ev = explode_events(docs)
    per_event = ev.groupBy(F.trunc("day", "month").alias("m")).agg(
        F.count_if(iso_date("event_date").isNotNull()).alias("silver_rows"))
    sig_days = (significant_events(ev).select("day").distinct()
                .groupBy(F.trunc("day", "month").alias("m")).agg(F.count("*").alias("event_days")))
    s, e = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    month_seq = F.when(s <= e, F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH")))
    months = spark.range(1).select(F.explode(month_seq.otherwise(F.array())).alias("m"))
    j = (months.join(per_doc, "m", "left").join(per_event, "m", "left").join(sig_days, "m", "left"))
    gold_days = F.datediff(F.least(F.last_day("m"), e), F.greatest(F.col("m"), s)) + 1

    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        F.year("m").alias("year"), F.month("m").alias("month"), n("documents").alias("documents"),
        n("events_in").alias("events_in"), n("silver_rows").alias("silver_rows"),
        (n("events_in") - n("silver_rows")).alias("dropped"), gold_days.cast("bigint").alias("gold_days"),
        n("event_days").alias("event_days"))
