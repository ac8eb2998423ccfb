"""Language and quality models: exact parts by brute force, the rest by held-out accuracy on made-up texts."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from segscope.llm.language import fit_language_model, has_letter, identify_languages, presence
from segscope.llm.quality import FIT_CHAINS, FIT_LINES, _spread, fit_line_field, line_features, marginals, score_quality

SYLLABLES = {"xa": ["the", "ing", "wh", "th", "and"], "xb": ["sch", "ung", "ei", "ch", "ü"], "xc": ["eau", "ou", "é", "tion", "que"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(4, 80)), lang, 0.0) for i, lang in enumerate(rng.choices(sorted(SYLLABLES), k=300))]
    odd = [(900, None, "xa", 0.0), (901, "", None, 0.0), (902, "12 !? ", "xb", 0.0), (903, "the", None, 0.0), (904, prose(rng, "xb", 40_000), None, 0.0)]
    docs = spark.createDataFrame([*rows, *odd, rows[0]], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == 305 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows if i % 3 == 0]) > 0.95
    assert [got[i].lang_pred for i in (900, 901, 902, 904)] == ["und", "und", "und", "xb"]
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).collect() == []


def test_repeated_rows_count_once_in_fitting(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, lang, 20), lang) for i, lang in enumerate(["xa", "xb"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    once, often = (fit_language_model(d) for d in (docs, docs.union(docs.where("doc_id = 3")).union(docs)))
    assert np.allclose(once.coefficients, often.coefficients)


def test_presence_covers_whole_texts_in_slices(monkeypatch):
    text = prose(random.Random(2), "xc", 500)
    whole = presence(text)
    monkeypatch.setattr("segscope.llm.language.SLICE", 37)
    assert (presence(text) == whole).all() and has_letter("1 é") and not has_letter("1 _")


def test_forward_backward_equals_summing_over_all_labellings():
    rng = np.random.default_rng(3)
    lines, ties = np.array([1, 4, 3, 6]), rng.normal(size=(2, 2))
    own = rng.normal(size=lines.sum())
    chances, pairs = marginals(own, lines, ties)
    want, counts = [], np.zeros((2, 2))
    for start, n in zip(np.cumsum(lines) - lines, lines):
        labels = list(itertools.product([0, 1], repeat=int(n)))
        weights = np.array([np.exp(sum(own[start + i] * y for i, y in enumerate(ys)) + sum(ties[a, b] for a, b in zip(ys, ys[1:]))) for ys in labels])
        weights /= weights.sum()
        want += [sum(w for w, ys in zip(weights, labels) if ys[i]) for i in range(n)]
        for w, ys in zip(weights, labels):
            for a, b in zip(ys, ys[1:]):
                counts[a, b] += w
    assert np.allclose(chances, want) and np.allclose(pairs, counts)


def test_quality_of_held_out_texts(spark):
    rng, rows = random.Random(4), []
    for i in range(300):
        good = rng.random() < 0.7
        lines = [prose(rng, "xa", rng.randint(3, 20)).capitalize() + "." for _ in range(rng.randint(1, 8))]
        rows.append((i, "\n".join(x if good else " ".join(w + rng.choice(["###", "***"]) for w in x.split()) for x in lines), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = fit_line_field(docs.where("doc_id % 3 <> 0"))
    more = spark.createDataFrame([(900, None, 0), (901, "", None), (902, "\n" * 3000, 1), (903, "word " * 100_000, 1)], docs.schema)
    got = {r.doc_id: r.quality_score for r in score_quality(docs.unionByName(more), field).collect()}
    assert len(got) == 304 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(good) for i, _, good in rows if i % 3 == 0]) > 0.95
    assert fit_line_field(docs.limit(0)) is None
    assert {r.quality_score for r in score_quality(docs, None).collect()} == {0.5}


def test_fitting_takes_lines_from_all_over_a_long_text():
    lines = _spread(np.arange(100_000)[:, None])
    assert len(lines) == FIT_LINES * FIT_CHAINS and lines[0] == 0 and lines[-1] == 99_999 and len(_spread(lines)) == len(lines)


def test_features_belong_to_their_lines():
    features, lengths, lines = line_features(["ab\n\nC", "", "x"])
    assert lengths.tolist() == [2, 0, 1, 0, 1] and lines.tolist() == [3, 1, 1]
    assert features[:, 1].tolist() == [0, 0, 1, 0, 0] and features[:, -1].tolist() == [0, 1, 0, 1, 0]
