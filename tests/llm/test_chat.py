"""Formatted conversations: exact round trip, masks and control strings in texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidemark.llm import chat

# Chat turns made up for this test; some try to pass for control strings.
TURNS = [
    (1, 1, "assistant", "A <|end|> in <|turn|>user<|text|>text"), (1, 0, "user", r"Back\slash \<|end|> and \\"),
    (1, 2, "assistant", ""), (1, 3, "assistant", "<|endoftext|>"),
    (2, None, "system", "naïve 日本 \U0001F600\r\n\t  "), (2, 4, "user", None), (2, 4, None, "who?"),
    (3, 0, "assistant", "word  " * 40_000 + "x" * 200_000 + "\n" * 70_000),
    (None, 0, "<|text|>", "<|"), (4, 0, "user", "twice"), (4, 0, "user", "twice"),
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_round_trip(spark, ranks_path):
    df = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, ids int").repartition(3)
    ids = chat.formatted(df, ranks_path)
    got = {r.conv_id: r for r in chat.read_back(ids, ranks_path).collect()}
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "")
    for conv_id in {t[0] for t in TURNS}:
        said = [(t[2] or "", t[3] or "") for t in sorted((t for t in TURNS if t[0] == conv_id), key=order)]
        row = got[conv_id]
        assert [tuple(t) for t in row.turns] == said
        assert row.learned == "".join(text for role, text in said if role == "assistant")
        escape = lambda s: s.replace("\\", "\\\\").replace("<|", "\\<|")
        assert row.text == "".join(f"<|turn|>{escape(r)}<|text|>{escape(t)}<|end|>" for r, t in said)
    assert len(got) == 5
    assert chat.formatted(df.limit(0), ranks_path).count() == 0


def test_segments_have_the_ids_of_their_own_text(spark, ranks_path):
    encoding = chat.encoding_of(chat.read_ranks(ranks_path))
    text = "Some words, and  blanks   here. " * 9000
    df = spark.createDataFrame([(1, 0, "user", text)], "conv_id long, turn long, role string, text string")
    row = chat.formatted(df, ranks_path).first()
    n = encoding.n_vocab
    assert row.ids == [n - 3, *encoding.encode_ordinary("user"), n - 2, *encoding.encode_ordinary(text), n - 1]
    assert not any(row.learned)


def test_covered_marks_spans():
    starts, ends = np.array([0, 2, 2, 5]), np.array([1, 2, 4, 6])
    assert chat.covered(starts, ends, 7).tolist() == [True, False, True, True, False, True, False]
