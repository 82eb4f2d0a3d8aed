"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter's place in an n-gram permutes
(rotates) its vector; multiplying the vectors of an n-gram's letters binds them into one,
almost orthogonal to those of all other n-grams. The sum of a text's n-gram vectors is its
profile, the sum over all texts of a language is the language's prototype, and a text has
the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 3
DIMENSIONS = 512
#: An n-gram is one number: its letters' code points, 21 bits each, 0 between words.
CODE_BITS = 21
#: n-grams whose vectors exist at the same time.
BOUND_TOGETHER = 8192
#: n-grams of all languages that a task holds before it adds up their vectors.
COUNTED_TOGETHER = 1 << 20
LETTER = r"\p{L}"


@lru_cache(1 << 17)
def _is_letter(code: int) -> bool:
    return chr(code).isalpha()


@lru_cache(1 << 17)
def _letter_vector(code: int, seed: int) -> np.ndarray:
    return np.random.default_rng((seed, code)).choice(np.array([-1, 1], dtype=np.int8), size=DIMENSIONS)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams of letters, case ignored, and how often each occurs."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    others = [code for code in np.unique(codes).tolist() if not _is_letter(code)]
    codes[np.isin(codes, others)] = 0
    # Any run of other characters is one separator; the text begins and ends with one.
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
    if len(codes) < GRAM:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.unique(sum(codes[i:len(codes) - GRAM + 1 + i] << CODE_BITS * (GRAM - 1 - i) for i in range(GRAM)),
                     return_counts=True)


def bundle(grams: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """The sum of the n-grams' vectors, each taken as often as it occurs."""
    places = [grams >> CODE_BITS * (GRAM - 1 - i) & (1 << CODE_BITS) - 1 for i in range(GRAM)]
    letters = np.unique(np.concatenate(places))
    vectors = np.array([_letter_vector(code, seed) for code in letters.tolist()], dtype=np.int8).reshape(-1, DIMENSIONS)
    turned = [np.roll(vectors, GRAM - 1 - i, axis=1) for i in range(GRAM)]
    rows = [np.searchsorted(letters, place) for place in places]
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(grams), BOUND_TOGETHER):
        part = slice(at, at + BOUND_TOGETHER)
        bound = turned[0][rows[0][part]]
        for i in range(1, GRAM):
            bound *= turned[i][rows[i][part]]
        few = counts[part].sum() < 2 ** 24  # whole numbers up to here are exact in 32 bits
        total += counts[part].astype(np.float32 if few else np.float64) @ bound.astype(np.float32 if few else np.float64)
    return total


def language_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        seed: int = 0) -> dict[str, np.ndarray]:
    """The prototype of each language, from all rows whose text and language are not null.

    Tasks count the n-grams of many texts of a language before they bundle them; only sums
    of vectors are shuffled, and the driver gets ``DIMENSIONS`` numbers per language. All
    values are integers, so the result doesn't depend on the order of summation.
    """
    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        counted: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        held = 0

        def add_up() -> None:
            for lang, texts in counted.items():
                grams, at = np.unique(np.concatenate([t[0] for t in texts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([t[1] for t in texts]), len(grams))
                totals[lang] = totals.get(lang, 0) + bundle(grams, counts, seed)
            counted.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counted.setdefault(lang, []).append(gram_counts(text.as_py()))
                held += len(counted[lang][-1][0]) + 1
                if held > COUNTED_TOGETHER:
                    add_up()
                    held = 0
        add_up()
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                                              pa.array(total.astype(np.int64))], names=["lang", "at", "value"])

    labelled = docs.select(F.col(lang_col).cast("string"), F.col(text_col)).toDF("lang", "text").dropna()
    rows = (labelled.mapInArrow(bundles, "lang string, at int, value long")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).collect())
    prototypes: dict[str, np.ndarray] = {}
    for lang, at, value in sorted(rows):
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    return prototypes


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
             seed: int = 0) -> DataFrame:
    """Predict each row's language: ``id_col, lang_pred, score``.

    The score is the cosine between the text's profile and the prototype, not below 0.
    Texts that are null or hold no letter get ``und`` and 0, and so does every text when
    there is no prototype. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-9) for n in names], dtype=np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text, has_letter in zip(batch.column(1), batch.column(2).to_pylist()):
                grams, counts = gram_counts(text.as_py()) if has_letter and names else ((), ())
                if not len(grams):
                    langs.append("und")
                    scores.append(0.0)
                    continue
                profile = bundle(grams, counts, seed)
                cosines = matrix @ profile / max(float(np.linalg.norm(profile)), 1e-9)
                best = int(cosines.argmax())
                langs.append(names[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False)).alias("has_letter"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
