"""Format conversations as token ids for training, with a mask over what is to be learned.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  The control strings are reserved ids
beyond the vocabulary; role and text are encoded by themselves, so no text can yield a
reserved id.  A backslash before each backslash and control string of a text keeps the
formatted text readable as well.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.turns import conversations, sorted_turns

TURN, TEXT, END = CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16   # longer texts are encoded piece by piece
BATCH_IDS = 1 << 20     # ids that go into one batch of the result, unless a conversation has more


def escaped(text: Column) -> Column:
    """``text`` with a backslash before each backslash and before whatever could begin a control string."""
    return F.regexp_replace(text, r"\\|<(?=\|)", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def encoding_of(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The vocabulary with the control strings behind it."""
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={control: first + k for k, control in enumerate(CONTROLS)})


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces, cut before a blank that follows a word where there is one, as the vocabulary does itself."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = text.rfind(" ", at + 1, at + PIECE_CHARS)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.rfind(" ", at + 1, cut)
        cut = cut if cut > 0 else at + PIECE_CHARS
        yield text[at:cut]
        at = cut
    yield text[at:]


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans: a running sum of one more at a start and one less at an end."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends, -1)
    return np.cumsum(marks[:-1]) > 0


def assembled(turns: list[tuple[list[int], list[int], bool]], controls: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one conversation from the ids of each turn's role and text, and whether the text is learned."""
    sizes = np.array([(1, len(role), 1, len(text), 1) for role, text, _ in turns], np.int64)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    starts, n = ends - sizes, int(ends[-1, -1])
    ids = np.empty(n, np.int32)
    for place, control in zip((0, 2, 4), controls):
        ids[starts[:, place]] = control
    for place in (1, 3):
        ids[covered(starts[:, place], ends[:, place], n)] = np.fromiter((i for turn in turns for i in turn[place // 2]), np.int32)
    learned = np.array([turn[2] for turn in turns])
    return ids, covered(starts[learned, 3], ends[learned, 3], n)


def formatted(turns: DataFrame, ranks_path: str, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, ids array<int>, learned array<boolean>``: one row for each conversation of ``turns(conv_id, turn, role, text)``.

    ``learned`` is true for the ids of texts of ``learned_role``, not for control ids.  Turns
    are in order of their number, then role and ids; rows without a number come first.
    Null roles and texts count as empty, repeated rows as repeated turns, and rows without a
    conv_id as one conversation.  The vocabulary file is read on the driver and sent along.
    A text is encoded before its conversation is brought together, which then is one row.
    """
    ranks = read_ranks(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch[at:at + 256]
                ids = [pa.array([[i for piece in pieces(text.as_py()) for i in encoding.encode_ordinary(piece)]
                                 for text in part.column(name)], pa.list_(pa.int32())) for name in ("role", "text")]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("conv_id", "turn", "role")), *ids, part.column("learned")],
                                                 ["conv_id", "turn", "role", "role_ids", "text_ids", "learned"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, n_ids = max(ranks.values()) + 1, [], 0
        controls = [first + k for k in range(len(CONTROLS))]
        for conv_id, rows in conversations(batches):
            held.append((conv_id, *assembled(list(rows), controls)))
            n_ids += len(held[-1][1])
            if n_ids > BATCH_IDS:
                yield as_batch(held)
                held, n_ids = [], 0
        if held:
            yield as_batch(held)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        offsets = pa.array(np.append(0, np.cumsum([len(ids) for _, ids, _ in rows])), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([row[c] for row in rows]))) for c in (1, 2)]
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int64()), *lists], ["conv_id", "ids", "learned"])

    text_of = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    segments = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), escaped(text_of("role")).alias("role"),
                            escaped(text_of("text")).alias("text"), (text_of("role") == learned_role).alias("learned"))
    encoded = segments.mapInArrow(encode, "conv_id long, turn long, role string, role_ids array<int>, text_ids array<int>, learned boolean")
    return (sorted_turns(encoded, "turn", "role", "text_ids").select("conv_id", "role_ids", "text_ids", "learned")
            .mapInArrow(assemble, "conv_id long, ids array<int>, learned array<boolean>"))


def read_back(conversations: DataFrame, ranks_path: str) -> DataFrame:
    """What formatted conversations say: ``conv_id, text, turns array<struct<role, text>>, learned string``.

    ``text`` is the whole with its control strings; ``turns`` and ``learned``, all that is
    under the mask, are as they were before formatting.
    """
    ranks = read_ranks(ranks_path)
    schema = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("learned", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks)
        turn, text, end = (encoding.encode_single_token(control) for control in CONTROLS)
        for batch in batches:
            for conv_id, ids, learned in zip(*batch.columns):
                ids, mask = ids.values.to_numpy(), learned.values.to_numpy(zero_copy_only=False)
                said = [{"role": encoding.decode(ids[a + 1:b].tolist()), "text": encoding.decode(ids[b + 1:c].tolist())}
                        for a, b, c in zip(*(np.flatnonzero(ids == control) for control in (turn, text, end)))]
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id.as_py(), "text": encoding.decode(ids.tolist()),
                                                   "learned": encoding.decode(ids[mask].tolist()), "turns": said}], schema)

    read = conversations.select("conv_id", "ids", "learned").mapInArrow(
        run, "conv_id long, text string, learned string, turns array<struct<role string, text string>>")
    plain = F.transform("turns", lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))
    return read.select("conv_id", "text", plain.alias("turns"), unescaped(F.col("learned")).alias("learned"))
