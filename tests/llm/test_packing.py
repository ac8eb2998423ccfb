"""Packing: exact token ids, whole documents, gapless sequences and few of them."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from segscope.llm.packing import packed_documents, plan_sequences
from segscope.llm.tokens import load

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [
    "", " ", "a", " a", "a ", "  a  b", "a \n b\n  c\t d", "<|endoftext|> x <|endoftext|>", "a<|endoftext|> b", "x" * 5000,
    "don't  'S   b \x1c c", "é ü 　 ß 漢字 🙂🙂", "\0 a \0b", "a\x85 b", "que&&& 12,5 THE!! it's\r\n",
]


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")
def test_ids_equal_those_of_the_whole_text():
    whole, rng = Tokenizer.from_file(PATH), random.Random(1)
    texts = ODD + ["".join(rng.choices("ab Z\n é'1!", k=rng.randrange(60))) for _ in range(2000)]
    for text in texts:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert load(PATH).encode(text) == ids, text


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")
def test_long_white_space():
    whole = Tokenizer.from_file(PATH)
    for text in ("\n" * 1_000_000, "a" + " " * 1_000_000 + "b c", "x " + "\t\n" * 5000 + " y"):
        assert load(PATH).encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def fill(plan, counts):
    bins = defaultdict(list)
    for k, (length, first, sequence, offset) in enumerate(plan.tolist()):
        last = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
        for i in range(last - first):
            bins[sequence + i].append((offset, length))
    return bins


def test_plan_has_every_piece_once_without_gaps_and_is_tight():
    rng = random.Random(4)
    for trial in range(300):
        capacity = rng.choice([10, 64, 100])
        counts = Counter(rng.randint(1, capacity if trial % 2 else capacity // 2) for _ in range(rng.randrange(1, 400)))
        bins = fill(plan_sequences(counts, capacity), counts)
        assert Counter(x for b in bins.values() for _, x in b) == counts
        for b in bins.values():
            ends = np.cumsum([x for _, x in sorted(b)])
            assert [at for at, _ in sorted(b)] == [0, *ends[:-1]] and ends[-1] <= capacity
        falling, plain = sorted(counts.elements(), reverse=True), []
        for x in falling:
            best = min((k for k, room in enumerate(plain) if room >= x), key=plain.__getitem__, default=None)
            if best is None:
                plain.append(capacity - x)
            else:
                plain[best] -= x
        assert len(bins) <= len(plain) + 1
    assert len(fill(plan_sequences({34: 3, 66: 3}, 100), {34: 3, 66: 3})) == 3


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")
def test_documents_can_be_rebuilt_from_their_places(spark):
    rng, whole = random.Random(2), Tokenizer.from_file(PATH)
    texts = [*ODD, None, *(" ".join(rng.choices(["word", "other,", "été"], k=rng.randrange(200))) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packed_documents(docs, PATH, capacity=64).collect()
    places = defaultdict(list)
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[1:])
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
            places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packed_documents(docs.limit(0), PATH).collect() == []
