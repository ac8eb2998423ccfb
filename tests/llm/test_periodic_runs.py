"""Runs of repeated words against a search through all periods."""

import hashlib
import random

from segscope.llm.periodic_runs import collapse_runs, run_digests, text_runs


def plain(words, min_words, min_repeats):
    """All runs, by comparing the words at every distance."""
    seen = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(min_words, min_repeats * period) and i > start:
                    seen.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in seen.items())


def made_up(rng):
    """Text of few words in which pieces repeat, some with a changed word."""
    words = []
    for _ in range(rng.randrange(6)):
        piece = rng.choices(b"a b c".split() if rng.random() < 0.7 else [b"%d" % k for k in range(50)], k=rng.randrange(1, 12)) * rng.choice([1, 1, 2, 3, 5, 9])
        if rng.random() < 0.3:
            piece[rng.randrange(len(piece))] = b"x"
        words += piece
    return words + words[: rng.randrange(20)] * rng.choice([1, 1, 4])


def test_runs_as_by_trying_all_periods():
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(1500)] + [[], [b"a"], [b"a"] * 7, [b"a"] * 500, [b"a", b"b"] * 100, [b"a", b"b", b"a", b"a", b"b"] * 60]
    fibonacci = [b"a"], [b"a", b"b"]
    while len(fibonacci[1]) < 1000:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    texts += [fibonacci[1], texts[0], texts[0] * 3]
    for limits in ((24, 3), (4, 2), (6, 3)):
        got = text_runs(texts, *limits)
        want = [plain(t, *limits) for t in texts]
        assert got == want and sum(map(len, want)) > 500


def test_runs_do_not_depend_on_other_texts():
    rng = random.Random(9)
    texts = [made_up(rng) for _ in range(60)]
    assert text_runs(texts, 6, 3) == [text_runs([t], 6, 3)[0] for t in texts]


def test_very_long_texts():
    rng = random.Random(1)
    words = [b"%d" % rng.randrange(9000) for _ in range(200_000)]
    assert text_runs([[b"a"] * 300_000, words, words * 3]) == [[(0, 300_000, 1)], [], [(0, 600_000, 200_000)]]


def test_collapsed_texts(spark):
    once = " ".join(f"w{k}" for k in range(12))
    rows = [(1, f"so  {once} {once}\n{once} w0 end", "x"), (1, "a b", "y"), (None, None, None), (2, "", "z"), (3, "é " * 30, "z")]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string")).collect()]
    assert got == [(1, [(1, 37, 12)], f"so {once} end"), (1, [], "a b"), (None, [], ""), (2, [], ""), (3, [(0, 30, 1)], "é")]


def test_digests(spark):
    tied = [b"a b c d".split() * 9, [b"x%d" % k for k in range(30)], [b"y"] * 5, b"e f g h".split() * 9]
    text = b" ".join(w for part in tied for w in part).decode()
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1][1:7] == (2, 0, 36, 4, 9000, sha("0,36,4\n71,36,4\n"))
    assert got[2][1:] == (0, None, None, None, None, sha(""), sha(""))
