"""Language of a text by its character n-grams, with a string kernel and ridge regression.

The blended-spectrum presence kernel of two texts is the share of distinct
1- to 3-grams that they have in common.  Some texts of each language serve as
Nyström landmarks.  One ridge regression per language, against the rest, is
solved in the space that they span.  Scoring is then a matrix product of a
batch's presence rows with the landmarks and one with the coefficients.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscope.llm.sampling import PARTS

#: Texts of each language that the model is fitted on, and how many of them are landmarks.
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-3
BUCKETS = 1 << 16
UNKNOWN = "und"
#: Characters of a text that are worked on at a time.
SLICE = 1 << 20


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def presence(text: str) -> np.ndarray:
    """Which n-grams of lower-case letters, with all else as spaces, occur in the whole text; as bits by hash."""
    seen = np.zeros(BUCKETS, bool)
    for at in range(0, len(text), SLICE):
        part = text[max(0, at - 2) : at + SLICE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        gram = codes = np.where((codes > 127) | (codes >= 97) & (codes <= 122), codes, np.uint32(32))
        for n in range(1, 4):
            seen[(gram * np.uint32(2654435761)) >> np.uint32(16)] = True
            gram = gram[:-1] * np.uint32(1000003) + codes[n:]
            if not len(gram):
                break
    return seen


class LanguageModel(NamedTuple):
    languages: list[str]
    #: The n-grams that landmarks have, whether each landmark has them, and the landmarks' counts of them.
    grams: np.ndarray
    landmarks: np.ndarray
    sizes: np.ndarray
    coefficients: np.ndarray

    def kernel(self, seen: np.ndarray) -> np.ndarray:
        sizes = np.maximum(seen.sum(axis=1), 1)
        return seen[:, self.grams].astype(np.float32) @ self.landmarks / np.sqrt(np.outer(sizes, self.sizes))

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """Confidence, from 0 to 1, that each text is in each language."""
        kernel = self.kernel(seen)
        return np.clip(np.c_[kernel, np.ones(len(kernel))] @ self.coefficients, 0, 1)


def fit_language_model(docs: DataFrame, seed: int = 0) -> LanguageModel | None:
    """Fit on ``TEXTS_PER_LANGUAGE`` texts of each ``lang``, chosen by a hash; None if there are none.

    Repeated rows count once.  What every task gets, the languages' sizes and the chosen ids, is bounded by the number of languages.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(PARTS))
    docs = docs.select("lang", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    labelled = docs.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("row_key", "lang").distinct()
    sizes = labelled.groupBy("lang").agg((F.lit(2 * TEXTS_PER_LANGUAGE + 100) / F.count("*") * PARTS).alias("share"))
    near = labelled.join(F.broadcast(sizes), "lang").where(place < F.col("share"))
    order = Window.partitionBy("lang").orderBy(place, "row_key")
    chosen = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TEXTS_PER_LANGUAGE)

    def run(batches):
        for batch in batches:
            seen = [np.packbits(presence(t)).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(seen, pa.binary())], ["lang", "seen"])

    texts = docs.select("row_key", "text").join(F.broadcast(chosen), "row_key").dropDuplicates(["row_key", "lang"]).select("lang", "text")
    rows = texts.mapInArrow(run, "lang string, seen binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, r.seen))
    seen = np.unpackbits(np.frombuffer(b"".join(r.seen for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(bool)
    languages = sorted({r.lang for r in rows})
    own = np.array([languages.index(r.lang) for r in rows])
    picked = np.concatenate([np.flatnonzero(own == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(languages))])
    grams = np.flatnonzero(seen[picked].any(axis=0))
    model = LanguageModel(languages, grams, seen[picked][:, grams].T.astype(np.float32), seen[picked].sum(axis=1), np.empty(0))
    values, vectors = np.linalg.eigh(model.kernel(seen[picked]).astype(float))
    kept = values > 1e-6 * values[-1]
    project = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.c_[model.kernel(seen) @ project, np.ones(len(seen))]
    balance = 1 / np.bincount(own)[own]
    gram = (mapped * balance[:, None]).T @ mapped
    solved = np.linalg.solve(gram + RIDGE * np.eye(len(gram)), (mapped * balance[:, None]).T @ np.eye(len(languages))[own])
    return model._replace(coefficients=np.r_[project @ solved[:-1], solved[-1:]].astype(np.float32))


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document, learning from those where ``learn_from`` holds.

    The prediction reads nothing but the whole text.  It is ``und``, with
    score 0, for a null text or one without letters, and for all texts if
    there is nothing to learn from.  Repeated rows are treated alike; columns
    other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    model = fit_language_model(docs.where(learn_from))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch[at : at + 128]
                texts = part.column(1).to_pylist()
                known = [k for k, t in enumerate(texts) if model and has_letter(t)]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    found = model.scores(np.stack([presence(texts[k]) for k in known]))
                    for k, row in zip(known, found):
                        names[k], scores[k] = model.languages[int(row.argmax())], float(row.max())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
