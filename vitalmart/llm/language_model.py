"""Language-model scores: a small causal self-attention model over subwords, beside exact word counts.

The attention model predicts the class of the next subword, then the subword within its class, both from the
context.  A text's score is the sum over all its subwords.  Long texts are read in overlapping windows; each subword
is scored once, with at least the overlap before it (but for the start of the text).

The model learns from all training texts, in rounds.  In each, the tasks train copies of the network in numpy on their
share of the texts, and the mean of the copies goes into the next round.  Only weights and subword counts reach the driver.

Word counts cover all training texts.  Each batch of documents keeps a sorted list of its distinct words.  The
lists are cut into parts, counted part by part, and the totals go back to the batches, so a frequent word
is one entry for each batch.
"""

from __future__ import annotations

import base64
import copy
import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmart.llm.tables import stored
from vitalmart.llm.texts import LOWER, blob, flat_bytes, joined, map_batches, span_hashes, word_bounds

WINDOW, OVERLAP, WIDTH = 32, 8, 16
ROUNDS, BATCH, BLOCKS = 6, 256, 16
LEAST, TASK = 128_000, 16_000  # windows to read in all, and in each task of a round
LARGE = np.float32(60)  # keeps exponentials finite
LOG2E = np.float32(1 / np.log(2))  # for powers of two, which are quicker than those of e
SCALE = np.float32(WIDTH**-0.5)
EARLIER = np.where(np.tri(WINDOW, dtype=bool), LARGE, np.float32(-1e9))  # most that each place may score each other one
SLICE, PART = 1 << 15, 32  # weights that change at once, and windows that attention reads at once
END = np.uint64(0xA0761D6478BD642F)
PART_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
PIECES = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_encoders: dict[int, object] = {}


class Subwords:
    """Ids from a public byte-level vocabulary (a .tiktoken rank file); the id after the last one ends a text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.size = max(self.ranks.values()) + 2
        self.key = hash((path, self.size))
        self.kind = np.uint16 if self.size < (1 << 16) - 1 else np.uint32
        self.blank = np.zeros(self.size, bool)
        self.blank[[i for x, i in self.ranks.items() if x.startswith(b" ")]] = True

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word (with a blank before it) end to end, and their number.

        Words hold no blanks, so many are encoded at once and each blank begins the next one.  Only after a word that
        ends in other white space, which would take that blank, does a new text begin.
        """
        import tiktoken

        if self.key not in _encoders:
            _encoders[self.key] = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})
        encode = _encoders[self.key].encode_ordinary
        text = b"".join(b" " + w for w in words).decode("utf-8", "replace")
        ids = np.concatenate([np.array(encode(x), np.int32) for x in re.split(r"(?<=\s)(?= )", text)])
        return ids, np.diff(np.flatnonzero(self.blank[ids]), append=len(ids))


def sequences(column: pa.Array, subwords: Subwords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, which of them each word is, where each text's begin, subword ids, and where each
    word's begin (an end, the last distinct word, follows each text)."""
    data, offsets = flat_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    words = pa.array(span_hashes(data, starts, ends)).dictionary_encode()
    distinct, own = words.dictionary.to_numpy(), words.indices.to_numpy()
    at = np.empty(len(distinct), np.int64)
    at[own] = np.arange(len(own))
    low = LOWER[data].tobytes()
    ids, sizes = subwords.encode([low[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())])
    ids, sizes = np.append(ids, np.int32(subwords.size - 1)), np.append(sizes, 1)
    begin = np.cumsum(sizes) - sizes
    own = np.insert(own, first[1:], len(distinct))
    bounds = first + np.arange(len(first))
    long = sizes[own]
    ends_at = np.cumsum(long)
    flat = np.repeat(begin[own] - ends_at + long, long) + np.arange(ends_at[-1] if len(long) else 0)
    return np.append(distinct, END), own, bounds, ids[flat], np.append(0, ends_at)


def windows(bounds: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """First place of each window, and the end of its text."""
    size, step = np.diff(bounds), WINDOW - overlap
    count = np.maximum(1, -(-(size - overlap) // step))
    k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(bounds[:-1], count) + k * step, np.repeat(bounds[1:], count)


def chosen(weight: np.ndarray, seen: np.ndarray, own: np.ndarray, slopes: tuple | None = None) -> np.ndarray:
    """Log-probability of row ``own`` of the weights for each row of ``seen``.

    ``slopes`` takes the gradients of both, times its last item.
    """
    z = seen @ (weight * LOG2E).T
    if max(z.max(), -z.min()) > LARGE:
        z -= z.max(1, keepdims=True)
    at = np.arange(0, z.size, len(weight)) + own
    picked = z.ravel().take(at)
    np.exp2(z, out=z)
    total = z @ np.ones(len(weight), np.float32)
    if slopes:
        by_weight, by_seen, share = slopes
        z *= (share / total)[:, None]
        z.ravel()[at] -= share
        np.matmul(z.T, seen, out=by_weight)
        by_seen += z @ weight
    return (picked - np.log2(total)) / LOG2E


class Attention:
    """One causal self-attention layer that predicts the class of the next subword, then the subword within it.

    Subwords are numbered by falling frequency.  A class ends where its size times its share of all subwords
    reaches one, which keeps the work for each prediction small.
    """

    def __init__(self, count: np.ndarray, seed: int = 5):
        self.edges, mass = [0], 0.0
        for i, share in enumerate(count / count.sum()):
            mass += share
            if (i + 1 - self.edges[-1]) * mass >= 1 or i == len(count) - 1:
                self.edges.append(i + 1)
                mass = 0.0
        self.group = np.repeat(np.arange(len(self.edges) - 1, dtype=np.uint16), np.diff(self.edges))
        self.shapes = {"embed": (len(count) + 2, WIDTH), "place": (WINDOW, WIDTH), "mix": (WIDTH, 3 * WIDTH),
                       "classes": (len(self.edges) - 1, 2 * WIDTH + 1), "members": (len(count), 2 * WIDTH + 1)}
        self.weights = np.zeros(sum(a * b for a, b in self.shapes.values()), np.float32)
        p, r = self.named(self.weights), np.random.default_rng(seed)
        for name in ("embed", "place", "mix"):
            p[name][:] = r.normal(size=p[name].shape) * 0.2
        in_class = np.bincount(self.group, count)
        p["classes"][:, -1] = np.log(in_class / count.sum())
        p["members"][:, -1] = np.log(count / in_class[self.group])

    def named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        cuts = np.cumsum([a * b for a, b in self.shapes.values()])[:-1]
        return {n: x.reshape(s) for (n, s), x in zip(self.shapes.items(), np.split(flat, cuts))}

    def read(self, p: dict[str, np.ndarray], ids: np.ndarray, kept: list | None = None) -> np.ndarray:
        """What each prediction sees: the attention's result, the input and a one.

        A few windows at a time stay in the cache; ``kept`` takes the values between for each such part.  A column of
        ones beside the attention's values gives the sums of its weights in the same product.
        """
        seen, mix = np.ones((*ids.shape, 2 * WIDTH + 1), np.float32), np.zeros((WIDTH + 1, 3 * WIDTH + 1), np.float32)
        mix[:-1, :-1], mix[-1, -1] = p["mix"], 1
        mix[:, :WIDTH] *= SCALE
        for i in range(0, len(ids), PART):
            part = seen[i:i + PART]
            np.add(p["embed"].take(ids[i:i + PART], 0), p["place"], out=part[..., WIDTH:-1])
            mixed = (part.reshape(-1, 2 * WIDTH + 1)[:, WIDTH:] @ mix).reshape(*part.shape[:2], -1)
            a = mixed[..., :WIDTH] @ mixed[..., WIDTH:2 * WIDTH].transpose(0, 2, 1)
            np.exp(np.minimum(a, EARLIER, out=a), out=a)
            h = a @ mixed[..., 2 * WIDTH:]
            share = 1 / h[..., -1:]
            np.multiply(h[..., :-1], share, out=part[..., :WIDTH])
            if kept is not None:
                kept.append((part, mixed, a, share))
        return seen

    def predict(self, p: dict[str, np.ndarray], seen: np.ndarray, at: np.ndarray, goal: np.ndarray,
                g: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of the subwords wanted at the places ``at``.

        If ``g`` takes the mean gradients of the weights, those for ``seen`` are returned too.
        """
        seen = seen.reshape(-1, 2 * WIDTH + 1)
        order = np.argsort(self.group[goal], kind="stable")
        at, goal, places = at[order], goal[order], len(seen)
        own, seen = self.group[goal], seen.take(at, 0)
        slope, share = np.zeros((len(at) + 1, seen.shape[1]), np.float32) if g else None, np.float32(1 / max(1, len(at)))
        logs = chosen(p["classes"], seen, own, g and (g["classes"], slope[:-1], share)) if len(at) else np.zeros(0, np.float32)
        cuts = np.searchsorted(own, np.arange(len(self.edges)))
        for c in np.flatnonzero(np.diff(cuts)).tolist():
            i, j, lo, hi = cuts[c], cuts[c + 1], self.edges[c], self.edges[c + 1]
            logs[i:j] += chosen(p["members"][lo:hi], seen[i:j], goal[i:j] - lo, g and (g["members"][lo:hi], slope[i:j], share))
        out = np.empty_like(logs)
        out[order] = logs
        if not g:
            return out, None
        back = np.full(places, len(at))
        back[at] = np.arange(len(at))
        return out, slope.take(back, 0)

    def slopes(self, ids: np.ndarray) -> np.ndarray:
        """Gradient of the mean negative log-likelihood; ``ids`` holds windows with the subword before each."""
        p, flat = self.named(self.weights), np.zeros_like(self.weights)
        g, before, goal = self.named(flat), ids[:, :-1], ids[:, 1:].ravel()
        kept: list[tuple] = []
        seen = self.read(p, before, kept)
        at = np.flatnonzero(goal < len(self.group))
        d = self.predict(p, seen, at, goal[at], g)[1].reshape(seen.shape)
        dx, mix = np.empty((*before.shape, WIDTH), np.float32), p["mix"].copy()
        mix[:, :WIDTH] *= SCALE
        for i, (part, mixed, a, share) in zip(range(0, len(ids), PART), kept):
            due = d[i:i + PART]
            dh = np.empty((*part.shape[:2], WIDTH + 1), np.float32)
            np.multiply(due[..., :WIDTH], share, out=dh[..., :-1])
            np.einsum("bij,bij->bi", dh[..., :-1], part[..., :WIDTH], out=dh[..., -1])
            dh[..., -1] *= -1
            ds = dh @ mixed[..., 2 * WIDTH:].transpose(0, 2, 1)
            ds *= a
            dmix = np.empty((*part.shape[:2], 3 * WIDTH), np.float32)
            np.matmul(ds, mixed[..., WIDTH:2 * WIDTH], out=dmix[..., :WIDTH])
            np.matmul(ds.transpose(0, 2, 1), mixed[..., :WIDTH], out=dmix[..., WIDTH:2 * WIDTH])
            np.matmul(a.transpose(0, 2, 1), dh[..., :-1], out=dmix[..., 2 * WIDTH:])
            dmix = dmix.reshape(-1, 3 * WIDTH)
            g["mix"] += part.reshape(-1, 2 * WIDTH + 1)[:, WIDTH:-1].T @ dmix
            np.add((dmix @ mix.T).reshape(*part.shape[:2], WIDTH), due[..., WIDTH:-1], out=dx[i:i + PART])
        g["mix"][:, :WIDTH] *= SCALE
        g["place"][:] = dx.sum(0)
        read = before.ravel()
        for column, values in zip(g["embed"].T, dx.reshape(-1, WIDTH).T):
            column[:] = np.bincount(read, values, len(column))
        return flat

    def fit(self, batches: Iterable[np.ndarray], rate: float) -> None:
        """Adam, one step for each batch of windows; the first steps are shorter.  Weights change in slices that fit the cache."""
        m, s = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for t, ids in enumerate(batches, 1):
            slopes = self.slopes(ids)
            step, scale = np.float32(rate * min(1, t / 20) / (1 - 0.9**t)), np.float32(1 / (1 - 0.99**t))
            for lo in range(0, len(slopes), SLICE):
                g, mean, square = (x[lo:lo + SLICE] for x in (slopes, m, s))
                mean *= np.float32(0.9)
                mean += np.float32(0.1) * g
                square *= np.float32(0.99)
                g *= g
                g *= np.float32(0.01)
                square += g
                np.sqrt(np.multiply(square, scale, out=g), out=g)
                g += np.float32(1e-7)
                np.divide(mean, g, out=g)
                g *= step
                self.weights[lo:lo + SLICE] -= g


class Model:
    """The network over the subwords that the training texts hold; all others share the place after them evenly."""

    def __init__(self, subwords: Subwords, count: np.ndarray):
        self.subwords = subwords
        known = np.argsort(-count, kind="stable")[:np.count_nonzero(count)]
        self.index = np.full(subwords.size + 2, len(known))
        self.index[known] = np.arange(len(known))
        self.index[-2:] = len(known) + 1, len(known) + 2
        self.new = -np.log(max(1, subwords.size - len(known)))
        self.net = Attention(np.append(count[known], 0.5))
        self.learned = 0

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-probability of each subword, given those before it in its text."""
        start, end = windows(bounds, OVERLAP)
        out, p = np.zeros(len(ids), np.float32), self.net.named(self.net.weights)
        for lo in range(0, len(start), 512):
            first, last = start[lo:lo + 512], end[lo:lo + 512]
            rows = self.index[cut(ids, first, last, bounds, self.subwords.size)]
            at = first[:, None] + np.arange(WINDOW)
            counts = (at < last[:, None]) & ((rows[:, :1] == self.index[-2]) | (np.arange(WINDOW) >= OVERLAP))
            wanted = np.flatnonzero(counts)
            goal = rows[:, 1:].ravel()[wanted]
            logs = self.net.predict(p, self.net.read(p, rows[:, :-1]), wanted, goal)[0]
            out[at.ravel()[wanted]] = logs + np.where(goal == len(self.net.group) - 1, self.new, 0)
        return out


def cut(ids: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Windows with the subword before each: ``size`` stands before a text, and one more after its end."""
    at = start[:, None] + np.arange(-1, WINDOW)
    rows = np.where(at < end[:, None], ids[np.clip(at, 0, len(ids) - 1)], size + 1)
    rows[np.isin(start, bounds[:-1]), 0] = size
    return rows


def passages(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """All texts cut into windows (``ids``), each subword wanted once, dealt evenly to the rounds of learning."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, bounds, ids, at = sequences(batch.column("text"), subwords)
        start, end = windows(at[bounds], 0)
        rows = np.concatenate([cut(ids, start[i:i + 8192], end[i:i + 8192], at[bounds], subwords.size).astype(subwords.kind)
                               for i in range(0, len(start), 8192)])
        places = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows[0].nbytes)
        cells = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(places), pa.py_buffer(rows)])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows)) % ROUNDS), cells], names=["round", "ids"])

    return map_batches(docs.select("text"), work, "round long, ids binary", BATCH_BYTES)


def subword_counts(rows: DataFrame, subwords: Subwords) -> np.ndarray:
    """How often each subword stands in the windows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(subwords.size + 2, np.int64)
        for batch in batches:
            ids = joined(batch.column("ids"), subwords.kind).reshape(-1, WINDOW + 1)
            count += np.bincount(ids[:, 1:].ravel(), minlength=len(count))
        found = np.flatnonzero(count[:subwords.size])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count[found])], names=["subword", "n"])

    count = np.zeros(subwords.size, np.int64)
    for subword, n in rows.select("ids").mapInArrow(work, "subword long, n long").groupBy("subword").agg(F.sum("n")).collect():
        count[subword] = n
    return count


def learn(rows: DataFrame, model: Model, repeats: int, rate: float) -> None:
    """Each partition of the windows trains its own copy of the network; their mean, by subwords read, replaces it."""
    kind = model.subwords.kind

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, r, read = copy.deepcopy(model.net), np.random.default_rng(6), 0

        def steps() -> Iterator[np.ndarray]:
            nonlocal read
            for batch in batches:
                ids = model.index[joined(batch.column("ids"), kind).reshape(-1, WINDOW + 1)]
                read += int((ids[:, 1:] < len(net.group)).sum())
                for _ in range(repeats if len(ids) else 0):
                    yield from (ids[k] for k in np.array_split(r.permutation(len(ids)), -(-len(ids) // BATCH)))

        net.fit(steps(), rate)
        if read:
            blocks = [blob(x) for x in np.array_split(net.weights, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int64()), pa.array([read] * BLOCKS, pa.int64()), pa.array(blocks, pa.binary())],
                                             names=["block", "n", "weights"])

    def mean(table: pa.Table) -> pa.Table:
        n, total = table.column("n").to_numpy(), 0
        for share, cell in zip(n / n.sum(), table.column("weights")):
            total = total + share * np.frombuffer(cell.as_buffer(), np.float32)
        return pa.table({"block": table.column("block")[:1], "n": pa.array([n.sum()], pa.int64()),
                         "weights": pa.array([blob(total.astype(np.float32))], pa.binary())})

    schema = "block long, n long, weights binary"
    got = sorted(rows.select("ids").mapInArrow(work, schema).groupBy("block").applyInArrow(mean, schema).collect())
    if got:
        model.net.weights = np.concatenate([np.frombuffer(x["weights"], np.float32) for x in got])
        model.learned += got[0]["n"]


def train(docs: DataFrame, subwords: Subwords) -> Model:
    """Fit the model on all texts.

    Each round takes its share of the windows, so the network reads every text.  It reads small inputs several times.
    """
    rows = stored(passages(docs, subwords), "passages")
    model, total = Model(subwords, subword_counts(rows, subwords)), rows.count()
    times = max(1, -(-LEAST // max(total, 1)))
    shares, repeats = min(times, ROUNDS), -(-times // ROUNDS)
    tasks = min(docs.sparkSession.sparkContext.defaultParallelism, 1 + total * shares * repeats // ROUNDS // TASK)
    for k in range(ROUNDS if total else 0):
        due = rows.filter(F.pmod(F.col("round") - k, F.lit(ROUNDS)) < shares)
        learn(due.repartition(tasks), model, repeats, 0.02 * (1 - k / ROUNDS))
    return model


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` has doc_id, text and held_out (those are not counted).  A null text counts as empty and has one
    token, its end.  There is one row for each input row.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, max(3, int(np.ceil(np.log2(max(1, total / PART_BYTES))))))

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, own, bounds, ids, at = sequences(batch.column("text"), model.subwords)
        held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        distinct, place = np.unique(words, return_inverse=True)
        own = place[own]
        learned = np.repeat(~held, np.diff(bounds))
        counts = np.bincount(own, learned, len(distinct)).astype(np.uint32)
        score = np.add.reduceat(model.score(ids, at[bounds]), at[bounds[:-1]], dtype=np.float64) / np.log(10)
        name, ids64 = uuid.uuid4().int >> 65, batch.column("doc_id").cast(pa.int64())
        missing = np.array(ids64.is_null())
        rows = [(-1, name, blob(own.astype(np.uint32)), blob(np.diff(bounds)), blob(ids64.fill_null(0).to_numpy()),
                 blob(held + 2 * missing.astype(np.uint8)), blob(score))]
        cuts = np.searchsorted(distinct >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        rows += [(p, name, blob(distinct[cuts[p]:cuts[p + 1]]), blob(counts[cuts[p]:cuts[p + 1]]), *[b""] * 3)
                 for p in np.flatnonzero(np.diff(cuts)).tolist()]
        kinds = [pa.int64()] * 2 + [pa.binary()] * 5
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["part", "batch", *"abcde"])

    def counted(table: pa.Table) -> pa.Table:
        words, counts = joined(table.column("a"), np.uint64), joined(table.column("b"), np.uint32)
        distinct, own = np.unique(words, return_inverse=True)
        sums = np.bincount(own, counts, len(distinct))
        cuts = np.cumsum([0, *(len(x.as_buffer()) // 8 for x in table.column("a"))])
        back = [blob(sums[own[i:j]]) for i, j in zip(cuts[:-1], cuts[1:])]
        first = np.zeros((len(back), 2))
        first[0] = sums.sum(), (sums > 0).sum()
        return pa.table({"part": table.column("part"), "batch": table.column("batch"), "a": pa.array(back, pa.binary()),
                         "n": first[:, 0].astype(np.int64), "v": first[:, 1].astype(np.int64)})

    rows = stored(map_batches(docs.select("doc_id", "text", "held_out"), packed,
                              f"part long, batch long, {', '.join(f'{c} binary' for c in 'abcde')}", BATCH_BYTES), "word-lists")
    totals = stored(rows.filter("part >= 0").select("part", "batch", "a", "b").groupBy("part").applyInArrow(
        counted, "part long, batch long, a binary, n long, v long"), "word-counts")
    n, v = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in "nv"]).first()

    def summed(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        own, sizes, ids, flags, score = (joined(table.column(c).slice(0, 1), k) for c, k in zip(
            "abcde", (np.uint32, np.int64, np.int64, np.uint8, np.float64)))
        count = joined(table.column("a").slice(1), np.float64)[own]
        at = np.cumsum(sizes) - sizes
        value = np.log10((count + 0.1) / (n + 0.1 * (v + 1)))
        return pa.table([pa.array(ids, mask=flags >= 2), pa.array(flags % 2 == 1), pa.array(sizes), pa.array(np.add.reduceat((count > 0).astype(np.int64), at)),
                         pa.array(np.full(len(ids), n)), pa.array(np.add.reduceat(value, at)), pa.array(score)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    back = totals.select("part", "batch", "a", *[F.lit(None).cast("binary").alias(c) for c in "bcde"])
    return rows.filter("part < 0").union(back).groupBy("batch").applyInArrow(
        summed, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def vocabulary(folder: str | None = None) -> Subwords:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Subwords(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
