"""Quality rules combined by weak supervision.

Each rule reads a few counts of a text and votes good or bad, or abstains.  How far a rule can
be trusted is not set by hand: expectation-maximisation over the votes of all documents
estimates the share of good documents and how often each rule objects to good ones and to each
kind of bad ones.  A document is kept if its posterior probability of being good is high enough, so
one weak objection does not remove it, and one strong objection does.

The votes of all documents are first counted by pattern in Spark.  There are at most
``3 ** len(RULES)`` patterns, whatever the size of the corpus, and only these counts reach the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import IS_SPACE, STARTS_CHAR, mix, shingle_hashes, small_batches, text_blocks
from tidemark.session import checkpoint_root

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_exclamations")


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: For each rule, when it votes bad and when it votes good; otherwise it abstains.
RULES: dict[str, Callable[[], tuple[Column, Column]]] = {
    "symbols": lambda: (_ratio("n_symbols", "n_words") > 0.1, _ratio("n_symbols", "n_words") < 0.02),
    "repeated_passages": lambda: (_ratio("n_repeat_words", "n_words") > 0.1, F.col("n_repeat_words") == 0),
    "vocabulary": lambda: ((F.col("n_words") >= 30) & (_ratio("n_distinct_words", "n_words") < 0.2),
                           _ratio("n_distinct_words", "n_words") > 0.4),
    "capitals": lambda: (_ratio("n_capitals", "word_chars") > 0.4, _ratio("n_capitals", "word_chars") < 0.15),
    "exclamations": lambda: (_ratio("n_exclamations", "n_words") > 0.1, _ratio("n_exclamations", "n_words") < 0.02),
    "repeated_lines": lambda: ((F.col("n_dup_lines") >= 2) & (_ratio("n_dup_lines", "n_lines") > 0.3),
                               F.col("n_dup_lines") == 0),
    "word_length": lambda: ((_ratio("word_chars", "n_words") < 2.5) | (_ratio("word_chars", "n_words") > 12),
                            _ratio("word_chars", "n_words").between(3.5, 9)),
}


#: Share of good texts that a rule is expected to object to.
OBJECTS_TO_GOOD = 0.01

#: Distinct words are counted in windows of so many words, as their share of a whole text falls with its length.
VOCABULARY_WINDOW = 1000


def _repeats(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their row, and which of them repeat an earlier one."""
    keys = mix(values + rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[:-1]] = same
    return repeated | later, later


def text_counts(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per row its ``doc_id`` and the counts named in ``COUNTS`` over the whole text.

    Words are runs of characters other than blanks and the controls 0x09 to 0x0D.
    ``n_repeat_words`` counts words inside runs of ``width`` words that occur at least twice
    in the text; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_distinct_words`` the distinct words of each window of ``VOCABULARY_WINDOW`` words, summed over
    the text.  A null text counts as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            rows, data = np.arange(len(block)), block.data
            starts, ends, first = block.words()
            n_words = np.diff(first)
            of_word = np.repeat(rows, n_words)
            words = block.hash(starts, ends)
            window = np.cumsum((np.arange(len(words)) - first[of_word]) % VOCABULARY_WINDOW == 0)
            distinct = n_words - np.bincount(of_word, _repeats(window, words)[1], len(rows)).astype(np.int64)

            runs, at = shingle_hashes(words, first, width)
            again = at[_repeats(of_word[at], runs)[0]]
            change = np.zeros(len(words) + width, np.int64)
            change[again] += 1
            change[again + width] -= 1
            covered = np.cumsum(change)[:len(words)] > 0

            solid = np.concatenate([[0], np.cumsum(~IS_SPACE[data], dtype=np.int64)])
            line_starts, line_ends, line_first = block.segments(data != 10)
            has_word = solid[line_ends] > solid[line_starts]
            of_line = np.repeat(rows, np.diff(line_first))[has_word]
            repeat = _repeats(of_line, block.hash(line_starts[has_word], line_ends[has_word]))[1]

            columns = [
                n_words, block.count((STARTS_CHAR & ~IS_SPACE)[data]), block.count(IS_SYMBOL[data]),
                np.bincount(of_line, repeat, len(rows)), np.bincount(of_word, covered, len(rows)),
                np.bincount(of_line, minlength=len(rows)), distinct, block.count(IS_UPPER[data]), block.count(data == 33),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c.astype(np.int64)) for c in columns)], ["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
    return small_batches(docs.select("doc_id", "text")).mapInArrow(count, schema)


def votes() -> list[Column]:
    """One column for each rule: -1 for bad, 1 for good, 0 where it abstains."""
    out = []
    for name, rule in RULES.items():
        bad, good = rule()
        out.append(F.when(bad, -1).when(good, 1).otherwise(0).alias(name))
    return out


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Expectation-maximisation over vote patterns; returns the posterior of each pattern.

    ``patterns`` holds a row of votes (-1, 0, 1) for each pattern, ``counts`` how many
    documents have it.  A text is bad in its own way: symbols, shouting and repetition seldom
    meet, and a single class of bad texts would take the rarer kinds for noise among good
    ones.  So there is one class of good texts and one of bad texts for each rule, which starts
    from that rule's objections.  Within a class votes are taken as independent.  Rules are
    written so that they seldom object to good texts: that belief (``OBJECTS_TO_GOOD``) weighs
    as much as the votes of all documents.  One count of smoothing keeps the rest finite.
    """
    counts, rules = counts.astype(float), patterns.shape[1]
    bad, good = (patterns < 0).astype(float), (patterns > 0).astype(float)
    share = np.array([0.8, *[0.2 / rules] * rules])
    objects = np.concatenate([np.full((1, rules), OBJECTS_TO_GOOD), np.where(np.eye(rules) > 0, 0.9, 0.1)])
    posterior = np.zeros((len(patterns), rules + 1))
    for _ in range(rounds):
        odds = np.log(share) + bad @ np.log(objects).T + good @ np.log(1 - objects).T
        posterior = np.exp(odds - odds.max(1, keepdims=True, initial=-1e9))
        posterior /= posterior.sum(1, keepdims=True)
        weight = (posterior * counts[:, None]).T
        share = (weight.sum(1) + 1) / (counts.sum() + rules + 1)
        objects = (weight @ bad + 1) / (weight @ (bad + good) + 2)
        objects[0] = (weight[0] @ bad + OBJECTS_TO_GOOD * (counts.sum() + 1)) / (weight[0] @ (bad + good) + counts.sum() + 1)
    return posterior[:, 0]


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the counts, ``quality`` (posterior) and ``trusted``.

    ``trusted`` is whether the posterior reaches ``least``.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    names = list(RULES)
    pattern = F.concat_ws(",", *votes())
    found = [(r["pattern"], r["count"]) for r in counts.groupBy(pattern.alias("pattern")).count().collect()]
    patterns = np.array([[int(v) for v in p.split(",")] for p, _ in found], int).reshape(-1, len(names))
    quality = estimate_accuracies(patterns, np.array([n for _, n in found]))
    known = F.create_map(*(F.lit(x) for (p, _), q in zip(found, quality.tolist()) for x in (p, q)))
    judged = counts.withColumn("quality", known[pattern] if found else F.lit(None).cast("double"))
    return judged.withColumn("trusted", F.col("quality") >= least)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document its base counts, whether it breaks a fixed limit, and whether it is kept.

    The fixed limits: fewer than 10 words, or over 20% of the words in repeated passages.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("trusted")).alias("kept"),
        F.col("quality").alias("posterior"))
