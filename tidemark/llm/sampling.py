"""Bounded samples of labelled texts, on which the classifiers of this package are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Of a longer text, a slice of so many characters takes part in fitting; every text is scored whole.
FITTED_CHARS = 32_768

#: Most rows that are drawn in all, unless there are more labels.
MOST_ROWS = 6_000


def id_remainder(divisor: int) -> Column:
    """CRC-32 of ``doc_id`` written as text, modulo ``divisor``: a fixed way to hold rows out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def draw_per_label(rows: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each ``label``, with their repeatable order as ``turn``.

    Every label that has rows takes part, and rows with a null label do not.  With many labels each gets
    fewer rows, so that there are at most ``MOST_ROWS`` or one for each label, whatever the size of the table.
    """
    rows = rows.filter(F.col("label").isNotNull())
    sizes = rows.groupBy("label").count().collect()
    if not sizes:
        return rows.withColumn("turn", F.lit(0.0)).limit(0)
    per_label = max(min(per_label, MOST_ROWS // len(sizes)), 1)
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["label"], per_label / r["count"])))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    ranked = Window.partitionBy("label").orderBy("draw", "doc_id")
    # Twice the share nearly always holds enough rows; small labels keep all of theirs.
    picked = rows.withColumn("draw", draw).filter(F.col("draw") < 2 * share[F.col("label")] + 8 * share[F.col("label")] / per_label)
    picked = picked.withColumn("turn", F.row_number().over(ranked) / F.lit(float(per_label))).filter("turn <= 1")
    return picked.drop("draw")


def collect_texts(rows: DataFrame) -> list[tuple]:
    """Rows drawn above as ``(label, text)`` in their order."""
    return [(r["label"], r["text"]) for r in rows.select("turn", "label", "text").orderBy("turn", "label", "text").collect()]


def fitted_text() -> Column:
    """The text, or of a long one a slice from a place that depends on ``doc_id``."""
    spare = F.greatest(F.length("text") - FITTED_CHARS, F.lit(0)) + 1
    return F.substring("text", (1 + F.pmod(F.xxhash64("doc_id"), spare)).cast("int"), F.lit(FITTED_CHARS))
