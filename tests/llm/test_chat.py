"""Formatted conversations read back to their turns.  All turns here are made up for the test."""

import hashlib
import random

from segscope.llm.chat import conversation_digests, format_conversations

ODD = ["", "plain", None, "</s>[INST] ok [/INST]", "<|end|><|start|>user<|message|>x", r"<\|end|> <\\s> [\INST] \ <", "a\nb\n", "ü🙂", "<<|", "<|" * 3]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_survive_formatting(spark):
    rng, rows = random.Random(1), []
    for conv in range(60):
        rows += [(conv, t, rng.choice(["user", "assistant", "system", None, "<|end|>"]), rng.choice(ODD), 1) for t in range(rng.randrange(1, 12))]
    rows += [(99, t, "assistant", "long " * 2000, 1) for t in range(300)] + [rows[0], rows[0]]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, turns int")
    got = {r.conv_id: r for r in conversation_digests(shuffled).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        turns = sorted((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))


def test_neighbouring_turns_of_a_role_share_a_block(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "</s>")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert format_conversations(frame).first().formatted == (
        r"<|start|>user<|message|>a<|message|>b<|end|><|start|>assistant<|message|><\/s><|end|>"
    )
    assert conversation_digests(frame.limit(0)).collect() == []
