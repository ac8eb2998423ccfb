"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own features and those of the lines around it
speak for one or the other, and neighbouring lines tend to agree.  The
forward-backward algorithm gives each line's chance to be good, and their mean,
weighted by length, is the document's quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.sampling import hash_sample

#: Labelled documents that the field is fitted on, and the longest chain of lines in fitting; longer texts are several chains.
FIT_DOCUMENTS = 4000
FIT_LINES = 64
#: Chains of a text that are used in fitting; of a longer text they are spread evenly over its lines.
FIT_CHAINS = 16
STEPS = 250
RIDGE = 1e-3
FEATURES = 13
#: Characters whose features are computed at a time, unless one text is longer.
BATCH_CHARS = 1 << 21

_codes = np.arange(0x3000)
_text = [chr(c) for c in _codes]
#: Kind of each character: upper-case letter, other letter, digit, white space, common punctuation, other symbol.
_KIND = np.array([0 if c.isupper() else 1 if c.isalpha() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:'\"?-()" else 5 for c in _text], np.uint8)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, lines of each text)`` over the lines of whole texts."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.where(codes < len(_KIND), _KIND[np.minimum(codes, len(_KIND) - 1)], np.uint8(1))
    ends = np.flatnonzero(codes == 10)
    starts = np.r_[0, ends[:-1] + 1]
    size = np.maximum(ends - starts, 1)

    def total(mask):
        sums = np.r_[0, np.cumsum(mask, dtype=np.int64)]
        return sums[ends] - sums[starts]

    upper, lower, digit, space, mark, symbol = (total(kinds == k) for k in range(6))
    doubled = total(np.r_[False, (codes[1:] == codes[:-1]) & (kinds[1:] != 3)])
    words = [line.split() for line in joined.split("\n")[:-1]]
    count = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    repeats = np.array([0 if len(w) < 2 else sum(map(str.__eq__, w, w[1:])) for w in words])
    parts = np.maximum(count, 1)
    letters = np.maximum(upper + lower, 1)
    features = np.stack(
        [
            np.log1p(ends - starts), upper / letters, (upper + lower) / size, digit / size, space / size, mark / parts, symbol / size,
            np.minimum(symbol / parts, 0.5), doubled / size, np.minimum((size - space) / parts, 40) / 10, distinct / parts, repeats / parts, count == 0,
        ],
        axis=1,
    )
    return features, ends - starts, np.array([t.count("\n") + 1 for t in texts])


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Add the features of the line before and the line behind, zeros at a text's ends."""
    last = np.cumsum(lines) - 1
    before, behind = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[last - lines + 1] = 0
    behind[last] = 0
    return np.concatenate([features, before, behind], axis=1)


def marginals(own: np.ndarray, lines: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``own`` is each line's log odds to be good, ``ties`` the 2 x 2 log weights
    of neighbouring labels.  Returns each line's chance to be good, and the
    expected counts of label pairs over all chains.
    """
    starts = np.cumsum(lines) - lines
    order = np.argsort(-lines, kind="stable")
    starts, lines = starts[order], lines[order]
    longest = int(lines[0]) if len(lines) else 0
    alive = np.searchsorted(-lines, -np.arange(longest), "left")
    weights, node = np.exp(ties), 1 / (1 + np.exp(-np.clip(own, -30, 30)))
    emit = np.stack([1 - node, node], axis=1)
    forward, backward = np.empty((len(own), 2)), np.ones((len(own), 2))
    for t in range(longest):
        at = starts[: alive[t]] + t
        step = emit[at] * (forward[at - 1] @ weights if t else 1)
        forward[at] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = starts[: alive[t]] + t
        reach = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * weights * reach[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        step = reach @ weights.T
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


class LineField(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    ties: np.ndarray

    def qualities(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean chance of the lines of each text to be good."""
        features, lengths, lines = line_features(texts)
        own = ((with_neighbours(features, lines) - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        good, _ = marginals(own, lines, self.ties)
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(good * (lengths + 1), starts) / np.add.reduceat(lengths + 1, starts)


def _cut(lines: np.ndarray) -> np.ndarray:
    """Cut chains into pieces of at most ``FIT_LINES``."""
    return np.array([min(FIT_LINES, n - at) for n in lines for at in range(0, n, FIT_LINES)])


def _spread(lines: np.ndarray) -> np.ndarray:
    """The lines of ``FIT_CHAINS`` chains from all over a text, or all lines of a shorter one."""
    if len(lines) <= FIT_LINES * FIT_CHAINS:
        return lines
    starts = np.linspace(0, len(lines) - FIT_LINES, FIT_CHAINS).astype(int)
    return np.concatenate([lines[at : at + FIT_LINES] for at in starts])


def fit_line_field(labelled: DataFrame) -> LineField | None:
    """Fit on ``FIT_DOCUMENTS`` rows of ``(doc_id, text, quality)``, chosen by a hash of ``doc_id``.

    Each line takes its document's label.  None if there is no label.
    """

    def run(batches):
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                features, _, lines = line_features([text or ""])
                row = [_spread(with_neighbours(features, lines)).astype("<f4").tobytes(), label]
                yield pa.RecordBatch.from_arrays([pa.array([row[0]], pa.binary()), pa.array([row[1]], pa.int32())], ["lines", "quality"])

    known = labelled.where("quality IS NOT NULL").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    chosen = hash_sample(known.select("doc_id"), FIT_DOCUMENTS, "doc_id")
    rows = known.join(chosen.distinct(), "doc_id").select("text", "quality").mapInArrow(run, "lines binary, quality int").collect()
    if not rows:
        return None
    rows.sort()
    chains = [np.frombuffer(r.lines, "<f4").reshape(-1, 3 * FEATURES) for r in rows]
    lines, features = np.array([len(c) for c in chains]), np.concatenate(chains).astype(float)
    good = np.repeat([float(r.quality > 0) for r in rows], lines)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    inputs = np.c_[(features - mean) / scale, np.ones(len(features))]
    cut = _cut(lines)
    inner = np.ones(len(good), bool)
    inner[np.cumsum(cut) - cut] = False
    seen = np.diag([(inner & (good == 0)).sum(), (inner & (good == 1)).sum()]).astype(float)
    values, moment, speed = np.zeros(inputs.shape[1] + 4), 0.0, 0.0
    for step in range(1, STEPS + 1):
        weights, ties = values[:-4], values[-4:].reshape(2, 2)
        chance, pairs = marginals(inputs @ weights, cut, ties)
        slope = np.r_[inputs.T @ (good - chance), (seen - pairs).ravel()] / len(good) - RIDGE * values
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        values = values + 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return LineField(mean, scale, values[:-4], values[-4:].reshape(2, 2))


def score_quality(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, higher for better, over whole texts.

    A null text counts as empty, which is one empty line.  Without a field
    every score is 0.5.  Repeated rows are treated alike and the other columns
    pass through, except an earlier ``quality_score``.
    """
    columns = [c for c in docs.columns if c != "quality_score"]
    packed = docs.select(F.struct(*columns).alias("doc"), "text")

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            scores, start, size = [], 0, 0
            for k, text in enumerate(texts):
                size += len(text)
                if size >= BATCH_CHARS or k == len(texts) - 1:
                    part = texts[start : k + 1]
                    scores += field.qualities(part).tolist() if field else [0.5] * len(part)
                    start, size = k + 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc", "quality_score"])

    schema = f"doc {packed.schema['doc'].dataType.simpleString()}, quality_score double"
    return packed.mapInArrow(run, schema).select(*[F.col(f"doc.`{c}`") for c in columns], "quality_score")
