"""Encode texts with a word-level BPE vocabulary, each distinct word once, and decode ids.

Texts are cut into words in blocks; a block holds its words as positions in its own list
of distinct words.  Those lists meet in one table of distinct words over the whole
corpus, where every word is encoded.  The ids then go back to the blocks by position.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

BLOCK_CHARS = 1 << 23   # texts that share a list of distinct words
WORD_ROWS = 100_000      # rows of the word table encoded at once
SPLIT_CHARS = 1 << 19   # cut at once; this bounds what a task holds besides its block
SPACE, LETTER, NUMBER, OTHER, MARKER = range(5)
#: English endings that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizers library's own patterns see it."""
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    classes = np.full(0x110000, MARKER, np.uint8)
    classes[points] = OTHER
    for pattern, kind in ((r"\s", SPACE), (r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        marked = normalizers.Replace(Regex(pattern), "\0")
        for part in np.array_split(points[1:], 256):
            seen = marked.normalize_str(part.tobytes().decode("utf-32-le"))
            classes[part[np.frombuffer(seen.encode("utf-32-le"), "<u4") == 0]] = kind
    return classes


def lowered(text: str) -> str:
    """Composed form in lower case, each character by itself (Python alone treats a final sigma differently)."""
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the words in an array of code points, and which code points belong to words."""
    kind = character_classes()[codes]
    inside = kind != SPACE
    start = inside & ((kind == NUMBER) | (kind == MARKER))
    start[0] = inside[0]
    start[1:] |= inside[1:] & (kind[1:] != kind[:-1])
    for at in np.flatnonzero((codes[:-1] == 39) & start[:-1] & (kind[1:] == LETTER)):  # an apostrophe by itself
        after = "".join(map(chr, codes[at + 1:at + 3]))
        ending = next((e for e in ENDINGS if after.startswith(e)), None)
        if ending:
            start[at + 1] = False
            rest = at + 1 + len(ending)
            if rest < len(codes) and kind[rest] == LETTER:
                start[rest] = True
    return np.flatnonzero(start), inside


def split_texts(texts: list[str], specials: list[str]) -> tuple[np.ndarray, pa.Array]:
    """Words per text, and all words in UTF-8.

    Special tokens stand in the text as lone surrogates while it is cut, since no text can hold those.
    """
    parts = []
    for text in texts:
        for k, special in enumerate(specials):
            text = text.replace(special, chr(0xD800 + k))
        parts.append(lowered(text))
    ends = np.cumsum([len(t) + 1 for t in parts])
    codes = np.frombuffer(("\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts, inside = word_spans(codes)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return counts, pa.array([], pa.binary())
    width = inside * np.uint8(1) + (codes >= 0x80) * inside + (codes >= 0x800) * inside + (codes >= 0x10000) * inside
    offsets = np.append(0, np.cumsum(np.add.reduceat(width, starts, dtype=np.int64))).astype(np.int32)
    data = codes[inside].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
    return counts, pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def split_block(texts: list[str], specials: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words per text, the block's distinct words, and each word as a position among them."""
    found, part, held = [], [], 0
    for text in texts:
        if part and held + len(text) > SPLIT_CHARS:
            found.append(split_texts(part, specials))
            part, held = [], 0
        part.append(text)
        held += len(text)
    found.append(split_texts(part, specials))
    coded = pa.concat_arrays([words for _, words in found]).dictionary_encode()
    return np.concatenate([counts for counts, _ in found]), coded.dictionary, coded.indices.to_numpy()


def special_tokens(tokenizer: Tokenizer) -> list[str]:
    return [t["content"] for t in json.loads(tokenizer.to_str())["added_tokens"]]


def packed(values: np.ndarray) -> bytes:
    """Bytes of each significance together, compressed: most positions are small numbers."""
    planes = np.ascontiguousarray(values.astype("<u4")).view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").ravel()


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id long, ids array<int>`` for every row of ``docs(doc_id, text)``.

    The ids are those of the tokenizers library without added special tokens, padding or
    truncation; special tokens that stand in a text are encoded as such.  Null texts are
    empty and give no ids.  ``docs`` is read twice, so it must come from stored tables.
    The vocabulary file is read on the driver and sent along; its size bounds it.
    """
    vocabulary = read_file(tokenizer_path)
    specials = special_tokens(Tokenizer.from_str(vocabulary))
    source = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """Texts in blocks of bounded length; a block is named by its place and its rows, as rows can be repeated."""
        place, ids, texts, held = 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if texts and held + len(text) > BLOCK_CHARS:
                    yield name(place, ids, texts), ids, texts
                    place, ids, texts, held = place + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
        if texts:
            yield name(place, ids, texts), ids, texts

    def name(place: int, ids: list, texts: list[str]) -> int:
        digest = xxhash.xxh64(repr((TaskContext.get().partitionId(), place, ids)).encode())
        for text in texts:
            digest.update(text.encode())
        return digest.intdigest() >> 1

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in blocks(batches):
            _, words, _ = split_block(texts, specials)
            for a in range(0, len(words), 50_000):
                part = words[a:a + 50_000]
                yield pa.RecordBatch.from_arrays([part, pa.array(np.full(len(part), block)), pa.array(
                    np.arange(a, a + len(part), dtype=np.int32))], ["word", "block", "position"])
            pa.default_memory_pool().release_unused()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of words, so equal words are next to each other and are encoded together."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads would only hold memory
        tokenizer, last_word, last_ids = Tokenizer.from_str(vocabulary), None, []

        def encoded(rows: pa.Table) -> pa.RecordBatch:
            nonlocal last_word, last_ids
            coded = rows.column("word").combine_chunks().dictionary_encode()
            words, ids = coded.dictionary.to_pylist(), []
            for a in range(0, len(words), 4096):
                plain = [w.decode("utf-8", "surrogatepass") for w in words[a:a + 4096] if w != last_word]
                plain = [specials[ord(w) - 0xD800] if "\ud800" <= w < "\ue000" and len(w) == 1 else w for w in plain]
                found = [e.ids for e in tokenizer.encode_batch(plain, add_special_tokens=False)]
                ids += [last_ids, *found] if len(plain) < len(words[a:a + 4096]) else found  # known from the rows before
            last_word, last_ids = words[-1], ids[-1]
            sizes, flat = np.fromiter(map(len, ids), np.int64, len(ids)), np.array([i for x in ids for i in x], np.int64)
            first, word = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
            block, position = (rows.column(name).to_numpy() for name in ("block", "position"))
            order = np.argsort(block, kind="stable")
            packs = []
            for at in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
                mine = word[at]
                packs.append((block[at[0]], len(at), int(sizes[mine].sum()), packed(position[at]), packed(sizes[mine]),
                              packed(flat[spread(first[mine], sizes[mine])])))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*packs)],
                                              ["block", "n_words", "n_ids", "positions", "sizes", "ids"])

        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= WORD_ROWS:
                yield encoded(pa.Table.from_batches(held))
                held = []
        if sum(map(len, held)):
            yield encoded(pa.Table.from_batches(held))

    def coded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts in blocks(batches):
            counts, words, codes = split_block(texts, specials)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([counts.tolist()]),
                                              pa.array([len(words)]), pa.array([packed(codes)])],
                                             ["block", "doc_ids", "counts", "n_distinct", "codes"])
            pa.default_memory_pool().release_unused()

    def join_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
        out = []
        for text in texts.to_pylist():
            sizes = np.zeros(text["n_distinct"], np.int64)
            parts = [(unpacked(w["positions"], w["n_words"]), unpacked(w["sizes"], w["n_words"]),
                      unpacked(w["ids"], w["n_ids"])) for w in words.to_pylist()]
            if sum(len(p[0]) for p in parts) != len(sizes):
                raise RuntimeError("the texts changed while they were being encoded")
            for position, size, _ in parts:
                sizes[position] = size
            first = np.cumsum(sizes) - sizes
            flat = np.zeros(int(sizes.sum()), np.int32)
            for position, size, ids in parts:
                flat[spread(first[position], size)] = ids
            counts = np.array(text["counts"], np.int64)
            codes = unpacked(text["codes"], int(counts.sum()))
            per_word = np.append(0, np.cumsum(sizes[codes]))
            offsets = per_word[np.append(0, np.cumsum(counts))].astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat[spread(first[codes], sizes[codes])]))
            out.append(pa.table({"doc_id": pa.array(text["doc_ids"], pa.int64()), "ids": ids}))
        pa.default_memory_pool().release_unused()
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
        return pa.concat_tables(out) if out else schema.empty_table()

    # The table of distinct words: a word has at most one row for each block, all of them together.
    table = (source.mapInArrow(distinct_words, "word binary, block long, position int")
             .repartition("word").sortWithinPartitions("word"))
    encoded = table.mapInArrow(encode_words, "block long, n_words long, n_ids long, positions binary, sizes binary, ids binary")
    coded = source.mapInArrow(coded_texts, "block long, doc_ids array<long>, counts array<long>, n_distinct long, codes binary")
    return coded.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join_ids, "doc_id long, ids array<int>")


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all the runs that start at ``first`` and are ``sizes`` long, one after the other."""
    ends = np.cumsum(sizes)
    out = np.repeat((first - (ends - sizes)).astype(np.int32), sizes)
    out += np.arange(len(out), dtype=np.int32)
    return out


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, decoded string``: the vocabulary's pieces for ``ids``, joined by a space.

    Special tokens are kept, and ids without a piece are left out, as the tokenizers library
    does for a vocabulary file without a decoder.  The table from id to piece is the
    vocabulary itself, so each task holds it and joins by position.  Null ids decode to null.
    """
    tokenizer = Tokenizer.from_str(read_file(tokenizer_path))
    if tokenizer.decoder is not None:
        raise ValueError("only vocabularies without a decoder are supported")
    known = tokenizer.get_vocab(with_added_tokens=True)
    pieces: list[str | None] = [None] * (max(known.values()) + 1)
    for piece, at in known.items():
        pieces[at] = piece

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.string())
        for batch in batches:
            ids = batch.column(1)
            for a in range(0, len(ids), 256):
                part = ids[a:a + 256]
                flat = part.flatten()
                inside = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces)))
                found = table.take(pc.if_else(inside, flat, None))
                offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy()))
                if found.null_count:
                    there = found.is_valid().to_numpy(zero_copy_only=False)
                    offsets, found = np.append(0, np.cumsum(there))[offsets], found.drop_null()
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), " ")
                texts = pc.if_else(part.is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:a + 256], part, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
