"""Pack tokenised documents into windows of a fixed number of tokens, with minimum bin slack.

Long documents first fill whole windows.  What remains of each document is shorter than a window.  For each new
window, the longest remainder is taken, and a subset-sum search over the other remaining lengths finds those that
fill it best; the sums that can be reached are the bits of one number.  Remainders that fill no window are laid
end to end and cut.  The last tokens of a block go to sequences whose lengths are powers of two, which need no
padding.

Each task packs its own documents block by block, so nothing is shuffled, and memory does not grow with the data.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
BLOCK_TOKENS = 1 << 21
LONG_TEXT = 1 << 18
VOCABULARY = "byte_bpe_50k"
# How the vocabulary's texts are split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[str, tuple] = {}


def token_ids(folder: str, text: str) -> np.ndarray:
    """The ids of ``text`` in the vocabulary ``byte_bpe_50k`` in ``folder``.

    tiktoken gives the same ids as tokenizers in a third of the time.  It fails on very long runs of white space;
    tokenizers then takes over.
    """
    import tiktoken
    import tokenizers

    if folder not in _loaded:
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        slow = tokenizers.Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
        special = {t.content: i for i, t in slow.get_added_tokens_decoder().items()}
        _loaded[folder] = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), slow
    fast, slow = _loaded[folder]
    parts = []
    for piece in pieces_at_blanks(text):
        try:
            parts.append(np.array(fast.encode(piece, allowed_special="all"), np.uint32))
        except ValueError:
            parts.append(np.array(slow.encode(piece, add_special_tokens=False).ids, np.uint32))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def pieces_at_blanks(text: str) -> Iterator[str]:
    """A long text in pieces that can be tokenised one by one: cut before single blanks between other characters."""
    start = 0
    while len(text) - start > LONG_TEXT:
        cut = _BLANK.search(text, start + LONG_TEXT)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


_BLANK = re.compile(r"(?<=[^\s]) (?=[^\s])")


def fullest(counts: np.ndarray, lengths: list[int], room: int) -> list[int]:
    """Lengths, each used at most ``counts`` times, whose sum comes closest to ``room`` without exceeding it."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        left, times = min(int(counts[length]), room // length), 1
        while left and not reach >> room & 1:
            take = min(times, left)
            wider = reach | (reach << (take * length)) & mask
            if wider != reach:
                steps.append((length, take, reach))
                reach = wider
            left, times = left - take, times * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used += [length] * take
            total -= length * take
    return used


def windows(sizes: np.ndarray, window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences that hold ``sizes`` tokens of each document, as lists of (document, start, length)."""
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(window)]
    for doc, size in enumerate(sizes):
        whole = int(size) // window * window
        for start in range(0, whole, window):
            yield [(doc, start, window)]
        if size > whole:
            waiting[size - whole].append((doc, whole))
    counts = np.array([len(w) for w in waiting])
    lengths = [n for n in range(window - 1, 0, -1) if counts[n]]
    loose = []
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        others = fullest(counts, [n for n in lengths if n <= window - longest], window - longest)
        counts[longest] += 1
        chosen = [longest, *others]
        if sum(chosen) == window:
            for n in others:
                counts[n] -= 1
            counts[longest] -= 1
            yield [(*waiting[n].pop(), n) for n in chosen]
        else:  # with fewer lengths left, nothing can fill such a window later either
            loose += [(doc, start, longest) for doc, start in waiting[longest]]
            counts[longest] = 0
        lengths = [n for n in lengths if counts[n]]
    rest = sum(n for *_, n in loose)
    room = [window] * (rest // window) + [1 << b for b in range(window.bit_length() - 1, -1, -1) if rest % window >> b & 1]
    pieces = iter(loose)
    doc, start, n = next(pieces, (0, 0, 0))
    for size in room:
        sequence = []
        while size:
            take = min(size, n)
            sequence.append((doc, start, take))
            start, n, size = start + take, n - take, size - take
            if not n:
                doc, start, n = next(pieces, (0, 0, 0))
        yield sequence


def packed(docs: DataFrame, folder: str, end: int = 1, window: int = WINDOW) -> DataFrame:
    """The documents' tokens, each followed by the id ``end``, in sequences of at most ``window`` tokens.

    One row for each piece: doc_id, start (tokens of its document before it), length, ids (32-bit little-endian
    numbers), doc_tokens, sequence_id and offset (tokens before it in the sequence).  Sequences are full, or
    their length is a power of two.  A null or empty text is only its end.  Rows that repeat an id are packed each.
    ``folder`` holds the vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        ids, tokens, size = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows: list[tuple] = []
            for pieces in windows(np.array([len(t) for t in tokens]), window):
                offset = 0
                for doc, start, n in pieces:
                    rows.append((ids[doc], start, n, tokens[doc][start:start + n].tobytes(), len(tokens[doc]), sequence, offset))
                    offset += n
                sequence += 1
                if len(rows) > 4000:
                    yield _piece_rows(rows)
                    rows = []
            if rows:
                yield _piece_rows(rows)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                own = np.append(token_ids(folder, text.as_py() or ""), np.uint32(end)).astype("<u4")
                ids.append(doc.as_py())
                tokens.append(own)
                size += len(own)
                if size >= BLOCK_TOKENS:
                    yield from flush()
                    ids, tokens, size = [], [], 0
        yield from flush()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _piece_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
