"""Small documents that the tests of this package share.  All texts are made up."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = ("the river runs past the old mill and the people of the town walk along it in the evening "
         "while the light fades over the hills and the bells of the small church ring for the hour")

#: Null, empty and blank texts, a blank that is a word (only ASCII blanks part words), other
#: scripts, repeated and very long texts.
ODD_TEXTS = [None, "", " \n\t ", "word", "\u00a0", "你好 \U0001f600 café ́", "12345 67890", PROSE, PROSE,
             "\\ | <|end|>", "a" * 70_000, (PROSE + "\n") * 400]


def documents(spark: SparkSession, texts: list, langs: list | None = None, sources: list | None = None) -> DataFrame:
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, a row that occurs twice, and rows without language or source."""
    frame = documents(spark, ODD_TEXTS)
    return frame.union(frame.filter("doc_id = 7")).union(spark.createDataFrame([(99, PROSE, None, None, None)], SCHEMA))
