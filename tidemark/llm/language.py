"""Language identification with a string kernel.

Two texts are alike in so far as they share runs of one to three bytes: the blended-spectrum
presence kernel counts the shared runs and divides by the geometric mean of their numbers.
A Nystroem map built from landmark texts turns the kernel into a few hundred features, and
kernel ridge regression on these separates each language from the rest.

The kernel with a landmark is a product of presence vectors, so the landmarks, the map and the
regression multiply into one matrix; a block of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import collect_texts, draw_per_label, fitted_text, id_remainder
from tidemark.llm.text import TextBlock, small_batches, text_blocks

#: Language of a text that is null or has no letter.
UNDETERMINED = "und"

#: Runs of 1, 2 and 3 bytes are numbered in one range, the shorter ones first.
RUN_LENGTHS = 3
N_RUNS = sum(256 ** n for n in range(1, RUN_LENGTHS + 1))

# ASCII capitals count as small letters.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.int32)


def _runs(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and numbers of all runs that lie within a text, for each run length."""
    data = _FOLD[block.data]
    rows = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    codes, offset = np.zeros(len(data), np.int32), 0
    for n in range(1, RUN_LENGTHS + 1):
        codes = (codes[:len(data) - n + 1] << 8) | data[n - 1:] if len(data) >= n else data[:0]
        whole = rows[:len(codes)] == rows[n - 1:] if n > 1 and len(codes) else slice(None)
        yield rows[:len(codes)][whole], codes[whole] + offset
        offset += 256 ** n


#: Most landmarks in all, unless there are more languages.
MOST_LANDMARKS = 1024


@dataclass
class LanguageModel:
    """``runs`` are the known byte runs, ``weights`` their weight for each of ``languages``."""

    languages: list[str]
    runs: np.ndarray
    weights: np.ndarray

    def presence(self, block: TextBlock, places: np.ndarray) -> np.ndarray:
        """A row for each text with ones where it has a known run, scaled to length one."""
        seen = np.zeros((len(block), len(self.runs) + 1), np.float32)
        for rows, codes in _runs(block):
            seen[rows, places[codes]] = 1
        seen = seen[:, :-1]
        return seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))

    def places(self) -> np.ndarray:
        """For every possible run its place among the known ones; the place after the last if unknown."""
        places = np.full(N_RUNS, len(self.runs), np.uint16)
        places[self.runs] = np.arange(len(self.runs))
        return places


def fit_languages(texts: Sequence[str], labels: Sequence[str], landmarks: int = 32, max_runs: int = 12_000,
                  ridge: float = 1e-2) -> LanguageModel:
    """Fit the model; the first ``landmarks`` texts of each language (fewer, if there are many) are the landmarks.

    ``max_runs`` bounds the model's size: the runs that most landmarks have are kept.
    """
    languages = sorted(set(labels))
    landmarks = max(min(landmarks, MOST_LANDMARKS // max(len(languages), 1)), 1)
    chosen: list[int] = []
    for language in languages:
        chosen += [i for i, x in enumerate(labels) if x == language][:landmarks]
    marks = TextBlock(pa.array([texts[i] for i in chosen], pa.large_string()))
    common = np.zeros(N_RUNS, np.int32)
    for rows, codes in _runs(marks):
        pairs = np.unique(rows.astype(np.int64) * N_RUNS + codes) % N_RUNS
        np.add.at(common, pairs, 1)
    found = np.flatnonzero(common)
    runs = np.sort(found[np.argsort(-common[found], kind="stable")[:max_runs]])
    model = LanguageModel(languages, runs, np.zeros((len(runs), len(languages)), np.float32))

    places = model.places()
    at_marks = model.presence(marks, places).astype(float)
    values, vectors = np.linalg.eigh(at_marks @ at_marks.T)
    sound = values > 1e-8
    to_features = at_marks.T @ (vectors[:, sound] / np.sqrt(values[sound]))  # runs x features
    features = np.concatenate([
        model.presence(TextBlock(pa.array(texts[i:i + 64], pa.large_string())), places) @ to_features
        for i in range(0, len(texts), 64)])
    truth = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    weight = 1 / np.maximum((truth > 0).sum(0), 1)[np.argmax(truth, 1)]  # languages count alike
    weighted = features * weight[:, None]
    solved = np.linalg.solve(weighted.T @ features + ridge * weight.sum() / len(texts) * np.eye(features.shape[1]),
                             weighted.T @ truth)
    model.weights = (to_features @ solved).astype(np.float32)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel | None, keep: bool = False) -> DataFrame:
    """Per row ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), or with ``keep`` all columns of
    ``docs`` for the rows whose language can be told (see ``identified``).

    Whole texts count.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if there was nothing to learn from (``model`` None).
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.places() if model else None
        for batch, block in text_blocks(batches):
            lettered = np.array([any(map(str.isalpha, t.as_py())) for t in block.texts], bool)
            names, best = np.full(len(block), UNDETERMINED, object), np.zeros(len(block))
            if model:
                margins = model.presence(block, places) @ model.weights
                first = np.argmax(margins, 1)
                names[lettered] = np.array(model.languages, object)[first[lettered]]
                best = np.clip((margins[np.arange(len(block)), first] + 1) / 2, 0, 1) * lettered
            if keep:
                yield batch.filter(pa.array((best >= LEAST_SCORE) & (names != UNDETERMINED)))
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(names, pa.string()), pa.array(best, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    if keep:
        return small_batches(docs).mapInArrow(score, docs.schema)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


#: Least score at which a text counts as written in one of the known languages.
LEAST_SCORE = 0.3


def learn_languages(docs: DataFrame, learn: Column, per_language: int = 300) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each known ``lang`` among the rows that ``learn`` allows."""
    rows = docs.filter(learn & (F.octet_length("text") > 0)).select("doc_id", fitted_text().alias("text"), F.col("lang").alias("label"))
    sample = collect_texts(draw_per_label(rows, per_language))
    return fit_languages([t for _, t in sample], [x for x, _ in sample]) if sample else None


def identify_languages(docs: DataFrame, fold: int = 2, folds: int = 4) -> DataFrame:
    """Predict the language of every document, learning only from rows outside the held-out fold."""
    held_out = F.coalesce(id_remainder(folds) == fold, F.lit(False))
    model = learn_languages(docs, ~held_out)
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that its ``lang`` column teaches."""
    return predict_languages(docs, learn_languages(docs, F.lit(True)), keep=True)
