"""Benchmark decontamination: documents that hold a benchmark passage, exactly or with a few edits.

A window of an item's size is laid over each place where three words in a row also stand in the item.  No
passage with the allowed number of edits can avoid that, since an edit spoils at most four such triples.  A
random walk (CGK) embeds window and item so that few edits become few differing places.  Repeated samples of
places serve as hash keys.  Windows that share a key with the item are checked by exact edit distance.

Items of one or two words are looked up as they are.  Long items are cut into passages of like size, each of
which counts as the item, so that no window grows with an item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmart.llm.texts import flat_bytes, map_batches, mix, span_hashes, word_bounds

KEYS = 24
PLACES = 8
WALKS = 8
PASSAGE_WORDS = 256
WINDOW_BYTES = 16 << 20
BATCH_BYTES = 16 << 20
BLOCK_BYTES = 64 << 20
SCHEMA = "doc_id long, item_id long, first_word long, edits long"


def phrases(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    out = words[:max(0, len(words) - size + 1)]
    for k in range(1, size):
        out = mix(out) + words[k:k + len(out)]
    return out


def normal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words as bytes, one blank between them, A-Z lower-cased."""
    return np.frombuffer(b" ".join(data[s:e].tobytes() for s, e in zip(starts, ends)).lower(), np.uint8)


@lru_cache(WALKS)
def walk_bits(seed: int) -> np.ndarray:
    """For each step and byte, whether the walk moves on; steps beyond the last start over."""
    return np.random.default_rng(seed).integers(0, 2, (4096, 256), dtype=np.uint8)


def walk(rows: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """CGK embedding of each row: copy the current byte, then step on or stay, by its random bit."""
    choice = walk_bits(seed)
    at, line = np.zeros(len(rows), np.int64), np.arange(len(rows))
    last, out = rows.shape[1] - 1, np.empty((len(rows), steps), np.uint8)
    for j in range(steps):
        byte = rows[line, np.minimum(at, last)]
        out[:, j] = np.where(at > last, 0, byte)
        at += choice[j % len(choice), byte]
    return out


def sampled(texts: list[np.ndarray], lengths: np.ndarray, seed: int) -> np.ndarray:
    """The sampled places of the walk over each text; places spread over twice the length given for it."""
    rows = np.zeros((len(texts), int(lengths.max())), np.uint8)
    for row, text in zip(rows, texts):
        row[:len(text)] = text
    places = np.random.default_rng([seed, 1]).random(KEYS * PLACES) * 2 * lengths[:, None]
    return np.take_along_axis(walk(rows, 2 * rows.shape[1], seed), places.astype(np.int64), 1)


def chunks(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions by rising length, in groups whose padded rows stay within ``WINDOW_BYTES``."""
    order = np.argsort(lengths, kind="stable")
    while len(order):
        most = max(1, min(4096, WINDOW_BYTES // int(lengths[order[:4096]].max())))
        yield order[:most]
        order = order[most:]


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest edits that turn the item into some part of the text."""
    column = np.arange(len(text) + 1)
    before = np.zeros(len(text) + 1, np.int64)
    for i, byte in enumerate(item, 1):
        row = np.empty_like(before)
        row[0] = i
        row[1:] = np.minimum(before[1:] + 1, before[:-1] + (text != byte))
        before = np.minimum.accumulate(row - column) + column
    return int(before.min())


class Items:
    """The passages to look for, with an index from word triples to their places."""

    def __init__(self, rows: list[tuple[int | None, str]]):
        self.ids, self.texts, self.edits, keys, where = [], [], [], [np.zeros(0, np.uint64)], []
        self.short: dict[int, dict[int, set]] = {1: {}, 2: {}}
        for item_id, text in rows:
            data, offsets = flat_bytes(pa.array([text]))
            starts, ends, _ = word_bounds(data, offsets)
            hashes = span_hashes(data, starts, ends)
            if 0 < len(hashes) < 3:
                self.short[len(hashes)].setdefault(int(phrases(hashes, len(hashes))[0]), set()).add(item_id)
                continue
            cuts = np.linspace(0, len(hashes), 1 - (-len(hashes) // PASSAGE_WORDS)).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:]):
                found = phrases(hashes[a:b], 3)
                begin = np.cumsum([0, *(ends[a:b] - starts[a:b] + 1)])[:len(found)]
                keys.append(found)
                where += [(len(self.ids), int(x)) for x in begin]
                self.ids.append(item_id)
                self.texts.append(normal(data, starts[a:b], ends[a:b]))
                self.edits.append((len(found) - 1) // 4)
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.where = keys[order], np.array(where, np.int64).reshape(-1, 2)[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[keys & np.uint64(len(self.seen) - 1)] = True
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.samples = np.zeros((WALKS, len(self.texts), KEYS * PLACES), np.uint8)
        for some in chunks(self.lengths):
            for seed in range(WALKS):
                self.samples[seed, some] = sampled([self.texts[k] for k in some], self.lengths[some], seed)

    def places(self, found: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Distinct (item, first byte) of the windows to look at, for a text with these triples and word starts."""
        hits = np.flatnonzero(self.seen[found & np.uint64(len(self.seen) - 1)])
        low, high = np.searchsorted(self.keys, found[hits]), np.searchsorted(self.keys, found[hits], side="right")
        each = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        item, offset = self.where[each].T
        return np.unique(np.stack([item, np.maximum(np.repeat(begin[hits], high - low) - offset, 0)], 1), axis=0)

    def share_a_key(self, windows: list[np.ndarray], items: np.ndarray) -> np.ndarray:
        """Which windows agree with their item in all sampled places of at least one key."""
        hit = np.zeros(len(windows), bool)
        for seed in range(WALKS):
            equal = sampled(windows, self.lengths[items], seed) == self.samples[seed, items]
            hit |= equal.reshape(-1, KEYS, PLACES).all(axis=2).any(axis=1)
        return hit

    def short_places(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int | None, int]]:
        """(text, item id, first word) of each item under three words, where it first stands in a text."""
        for size, known in self.short.items():
            found = phrases(hashes, size)
            at = np.flatnonzero(np.isin(found, np.array(list(known), np.uint64)))
            text = np.searchsorted(first, at, side="right") - 1
            inside = at + size <= first[text + 1]
            at, text = at[inside], text[inside]
            _, once = np.unique(np.stack([text.astype(np.uint64), found[at]], 1), axis=0, return_index=True)
            for i, p in zip(text[once], at[once]):
                for item_id in known[int(found[p])]:
                    yield int(i), item_id, int(p - first[i])


def leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, first_word, edits.

    Allowed are edits up to a quarter of the item's number of words; items under three words must stand there
    exactly.  An item over ``PASSAGE_WORDS`` words is found if one of its passages is.  The row tells where the
    match with the fewest edits begins.  Case of A-Z and the kind of white space do not count.  Null and empty
    texts match nothing, and neither do items under ``least_words`` words.  Rows that repeat an item's id count
    as that item.  A large benchmark is taken in blocks with an index of bounded size, each against all documents.
    """
    named = benchmark.filter("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    named = named.filter(F.size(F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")) >= least_words)
    cost = 5 * F.octet_length("text") + 2048 * (1 + F.octet_length("text") / 1000)
    blocks = 1 + int((named.agg(F.sum(cost)).first()[0] or 0) // BLOCK_BYTES)
    parts = []
    for b in range(blocks):
        rows = [tuple(r) for r in named.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()]
        parts.append(_search(docs.select("doc_id", "text"), Items(rows)))
    return reduce(DataFrame.union, parts)


def _search(docs: DataFrame, items: Items) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_bytes(batch.column("text"))
        starts, ends, first = word_bounds(data, offsets)
        hashes = span_hashes(data, starts, ends)
        found = phrases(hashes, 3)
        maybe = np.flatnonzero(items.seen[found & np.uint64(len(items.seen) - 1)])
        maybe = maybe[np.isin(found[maybe], items.keys)]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        texts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting: list[np.ndarray] = []

        def settle() -> None:
            rows = np.concatenate(waiting) if waiting else np.zeros((0, 3), np.int64)
            for chunk in chunks(items.lengths[rows[:, 1]]):
                some = rows[chunk]
                windows = [texts[i][0][p:p + items.lengths[k]] for i, k, p in some]
                for i, k, p in some[items.share_a_key(windows, some[:, 1])]:
                    if best.get((i, k), (0, 1))[1] == 0:
                        continue
                    most = items.edits[k]
                    edits = edit_distance(items.texts[k], texts[i][0][max(0, p - most):p + items.lengths[k] + most])
                    if edits <= most and ((i, k) not in best or edits < best[i, k][1]):
                        best[i, k] = int(np.searchsorted(texts[i][1], p, side="right") - 1), edits
            waiting.clear()
            texts.clear()

        for i in np.unique(np.searchsorted(first, maybe, side="right") - 1):
            a, b = first[i], first[i + 1]
            if b - a < 3:
                continue
            begin = np.cumsum([0, *(ends[a:b] - starts[a:b] + 1)])
            pairs = items.places(found[a:b - 2], begin)
            if len(pairs):
                texts[i] = normal(data, starts[a:b], ends[a:b]), begin
                waiting.append(np.column_stack([np.full(len(pairs), i), pairs]))
            if sum(map(len, waiting)) >= 4096:
                settle()
        settle()
        least: dict[tuple[int, int | None], tuple[int, int]] = {}
        for (i, k), (word, edits) in best.items():
            key = int(i), items.ids[k]
            least[key] = min(least.get(key, (edits, word)), (edits, word))
        for i, item_id, word in items.short_places(hashes, first):
            least[i, item_id] = min(least.get((i, item_id), (0, word)), (0, word))
        ids = batch.column("doc_id")
        rows = [(ids[i].as_py(), item_id, word, edits) for (i, item_id), (edits, word) in least.items()]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "item_id", "first_word", "edits"])

    return map_batches(docs, work, SCHEMA, BATCH_BYTES)


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged.  Rows without an id are kept.

    Items under three words stand in many texts by chance and remove none.
    """
    found = leaks(docs, benchmark, 3).filter("doc_id is not null").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
