"""Toxicity: two word-pair models with Kneser-Ney smoothing, one of toxic and one of ordinary texts.

A text's score compares its log-likelihoods under the two, per word, over the whole text and over its most
telling short stretch.  Word pairs that a class has hardly seen fall back to its single words, and rare words
to continuation counts that both classes share, so they say little either way.  A logistic function, fitted on
labelled texts that the counts leave out, turns this into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmart.llm.tables import stored
from vitalmart.llm.texts import flat_bytes, map_batches, mix, span_hashes, word_bounds

MOST_LABELLED = 40_000
DISCOUNT = 0.75
STRETCH = 4
BATCH_BYTES = 4 << 20


def pairs_of(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1]) + words[1:]


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, up to three marks at either edge left out, and the first word of each text."""
    data, offsets = flat_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    letter = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    for _ in range(3 if len(starts) else 0):
        starts = np.where((starts < ends - 1) & ~letter[starts], starts + 1, starts)
        ends = np.where((starts < ends - 1) & ~letter[ends - 1], ends - 1, ends)
    return span_hashes(data, starts, ends), first


class Table:
    """A fixed map from 64-bit keys to row numbers; 0 stands for unknown."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.rows = np.append(keys[order], np.uint64(2**64 - 1)), np.append(order + 1, 0)
        self.seen = np.zeros(1 << 23, bool)
        self.seen[keys & np.uint64(len(self.seen) - 1)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        maybe = np.flatnonzero(self.seen[keys & np.uint64(len(self.seen) - 1)])
        at = np.searchsorted(self.keys, keys[maybe])
        hit = self.keys[np.minimum(at, len(self.keys) - 1)] == keys[maybe]
        out[maybe[hit]] = self.rows[at[hit]]
        return out


class ClassModels:
    """Counts by class (column 0 ordinary, 1 toxic) for words and word pairs."""

    def __init__(self, words: pa.Table, pairs: pa.Table):
        take = lambda t, *names: np.stack([t.column(n).to_numpy().astype(float) for n in names], 1)
        self.words = Table(words.column("word").to_numpy().view(np.uint64))
        self.pairs = Table(pairs.column("pair").to_numpy().view(np.uint64))
        none = np.zeros((1, 2))
        count = np.vstack([none, take(words, "n0", "n1")])
        kinds = np.append(0.5, words.column("before").to_numpy().astype(float))
        total = np.maximum(count.sum(0), 1)
        shared = np.maximum(kinds, 0.5) / max(kinds.sum(), 1)
        left = DISCOUNT * (count > 0).sum(0) / total
        self.single = np.maximum(count - DISCOUNT, 0) / total + np.maximum(left, 1e-9) * shared[:, None]
        self.single[0] = 1e-9
        self.count = count
        self.both = np.vstack([none, np.maximum(take(pairs, "n0", "n1") - DISCOUNT, 0)])
        used = np.zeros_like(count)
        np.add.at(used, self.words.find(pairs.column("first").to_numpy().view(np.uint64)), self.both[1:])
        # what discounting leaves of each context goes to single words
        self.rest = np.where(count > 0, 1 - used / np.maximum(count, 1), 1.0).clip(1e-6, 1)

    def ratios(self, words: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Log of toxic over ordinary probability of each word; ``new`` marks the first word of each text."""
        w = self.words.find(words)
        chance = self.single[w]
        if len(words) > 1:
            p = self.pairs.find(pairs_of(words))
            v = w[:-1]
            joint = self.both[p] / np.maximum(self.count[v], 1) + self.rest[v] * chance[1:]
            chance = np.vstack([chance[:1], np.where(new[1:, None], chance[1:], joint)])
        return np.log(chance[:, 1]) - np.log(chance[:, 0])

    def features(self, column: pa.Array) -> np.ndarray:
        """For each text: its mean ratio, that of its best short stretch, and its highest ratio; 0 without words."""
        words, first = plain_words(column)
        new = np.zeros(len(words) + 1, bool)
        new[first[:-1]] = True
        out = np.zeros((len(first) - 1, 3))
        if len(words):
            ratio = self.ratios(words, new[:-1]).clip(-8, 8)
            sums = np.append(0, np.cumsum(ratio))
            full = np.flatnonzero(first[1:] > first[:-1])
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            end = np.minimum(np.arange(len(words)) + STRETCH, first[1:][owner])
            stretch = (sums[end] - sums[:-1]) / STRETCH
            out[full] = np.stack([(sums[first[1:]] - sums[first[:-1]])[full] / np.diff(first)[full],
                                  np.maximum.reduceat(stretch, first[:-1][full]), np.maximum.reduceat(ratio, first[:-1][full])], 1)
        return out


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, first = plain_words(batch.column("text"))
    toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
    inner = np.ones(max(len(words) - 1, 0), bool)
    inner[first[(first > 0) & (first < len(words))] - 1] = False
    keys = np.concatenate([words, pairs_of(words)[inner]]) if len(words) else words
    firsts = np.concatenate([words, words[:-1][inner]]) if len(words) else words
    nexts = np.concatenate([words, words[1:][inner]]) if len(words) else words
    pair = np.arange(len(keys)) >= len(words)
    kind = np.concatenate([toxic, toxic[1:][inner]]) if len(words) else toxic
    _, at, own = np.unique(keys, return_index=True, return_inverse=True)
    n1 = np.bincount(own, kind, len(at)).astype(np.int64)
    n0 = np.bincount(own, minlength=len(at)) - n1
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (
        keys[at].view(np.int64), firsts[at].view(np.int64), nexts[at].view(np.int64), pair[at], n0, n1)],
        names=["key", "first", "next", "pair", "n0", "n1"])


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> tuple[ClassModels, np.ndarray]:
    """The class models and the weights of the logistic function.

    ``labels`` has doc_id and toxic (toxic wins if both occur).  About ``most`` labelled documents are used
    if there are more.  Three in four are counted; the rest fit the logistic function.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    known = known.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))).filter(F.col("_part") < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic", F.pmod("_part", F.lit(4)).alias("_part"))
    grams = map_batches(rows.filter("_part > 0"), _counted, "key long, first long, next long, pair boolean, n0 long, n1 long", BATCH_BYTES)
    grams = stored(grams.groupBy("key", "first", "next", "pair").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "word-pairs")
    before = grams.filter("pair").groupBy(F.col("next").alias("key")).agg(F.count("*").alias("before"))
    words = grams.filter("not pair and n0 + n1 > 2").join(before, "key", "left").select(
        F.col("key").alias("word"), "n0", "n1", F.coalesce("before", F.lit(1)).alias("before"))
    pairs = grams.filter("pair and n0 + n1 > 3").select(F.col("key").alias("pair"), "first", "n0", "n1")
    model = ClassModels(words.toArrow(), pairs.toArrow())

    def measured(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = model.features(batch.column("text"))
        return pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch.column("toxic").cast(pa.int64())], names=["a", "b", "c", "toxic"])

    seen = map_batches(rows.filter("_part = 0"), measured, "a double, b double, c double, toxic long", BATCH_BYTES).toArrow()
    x = np.stack([seen.column(c).to_numpy() for c in "abc"], 1)
    return model, logistic(x, seen.column("toxic").to_numpy().astype(float))


def expand(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x[:, 0] * 5, x[:, 1], x[:, 2], np.maximum(x[:, 1] - 0.5, 0), np.maximum(x[:, 2] - 2, 0)])


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights by Newton steps with a small ridge."""
    z, w = expand(x), np.zeros(6)
    for _ in range(30 if len(y) else 0):
        p = 1 / (1 + np.exp(-z @ w))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(6) * 0.1, z.T @ (y - p) - 0.1 * w)
    return w


def scores(docs: DataFrame, model: ClassModels, weights: np.ndarray) -> DataFrame:
    """doc_id and the probability of being toxic for each input row; null and empty texts get the share without evidence."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        p = 1 / (1 + np.exp(-expand(model.features(batch.column("text"))) @ weights))
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(p)], names=["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), work, "doc_id long, score double", BATCH_BYTES)
