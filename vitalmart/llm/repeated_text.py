"""Remove passages of 100 or more bytes that stand earlier in the corpus.

Suffixes are sorted bucket by bucket, and only to the depth of 100 bytes.  The bucket of a suffix is the
smallest hash among the 32-byte pieces in its first 100 bytes, so equal passages meet in one bucket, and a
bucket seen once needs no sorting.  Within a part of the buckets, suffixes are grouped by their outer 31 bytes.
Ties are resolved by the ranks of a difference cover: positions whose remainders modulo 31 lie in a small
set, such that any two suffixes have a common shift to sampled positions.  Only the sampled strings are
sorted in full, which bounds memory.

Each batch of documents first resolves its own repeats, so a passage found everywhere is sent once a batch.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmart.llm.tables import stored
from vitalmart.llm.texts import blob, flat_bytes, joined, map_batches, mix, powers

LENGTH = 100
PIECE = 32
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every remainder modulo 31 is a difference of two of these
PART_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20
CHUNK = 1 << 19
LAST = 2**63 - 1

_sampled = np.isin(np.arange(PERIOD), COVER)
_shift = np.array([[next(d for d in range(PERIOD) if _sampled[(i + d) % PERIOD] and _sampled[(j + d) % PERIOD])
                    for j in range(PERIOD)] for i in range(PERIOD)])


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on; ``data`` is at most a megabyte."""
    up, down, table = powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[:len(data)], out=sums[1:])
    out = (sums[size:] - sums[:-size]) * down[:len(data) - size + 1]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ out >> np.uint64(29)


def runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the same smallest piece: bucket, first start, end of starts, and whether a passage
    holds that piece twice (it may then repeat within the run)."""
    found, low7 = [], np.uint64(127)
    for lo in range(0, len(text) - LENGTH + 1, CHUNK):
        low = piece_hashes(text[lo:lo + CHUNK + LENGTH - 1], PIECE) & ~low7
        place = np.arange(len(low), dtype=np.uint64) & low7
        both = []
        for x in (low | place, low | (low7 - place)):  # equal pieces are told apart by their place, counted up and down
            need, have = LENGTH - PIECE + 1, 1
            while have * 2 <= need:
                x = np.minimum(x[:-have], x[have:])
                have *= 2
            both.append(np.minimum(x[:have - need], x[need - have:]) if have < need else x)
        up, down = both
        cut = np.flatnonzero(np.append(True, up[1:] != up[:-1]))
        twice = (up & low7) != low7 - (down & low7)
        found.append((mix(up[cut] & ~low7), cut + lo, np.append(cut[1:], len(up)) + lo, np.logical_or.reduceat(twice, cut)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found))


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each size, end to end."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def repeats(text: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which passages (at places ``at`` of ``text``) equal one with a smaller (doc, start)."""
    again = np.zeros(len(at), bool)
    if len(at) < 2:
        return again
    ends = np.zeros(len(text), np.uint64)
    for lo in range(0, len(text) - PERIOD + 1, CHUNK):
        part = piece_hashes(text[lo:lo + CHUNK + PERIOD - 1], PERIOD)
        ends[lo:lo + len(part)] = part
    group = ends[at] * np.uint64(0x9E3779B97F4A7C15) + ends[at + LENGTH - PERIOD]
    order = np.lexsort((start, doc, group))
    tied = np.zeros(len(at), bool)
    same = group[order][1:] == group[order][:-1]
    tied[:-1] |= same
    tied[1:] |= same
    order = order[tied]
    if not len(order):
        return again
    # ranks of the sampled middles: with the outer 31 bytes they tell passages apart
    middle = LENGTH - PERIOD
    needed = np.zeros(len(text), bool)
    for c in range(PERIOD):
        places = at[order] + c
        needed[places[_sampled[places % PERIOD]]] = True
    sample = np.flatnonzero(needed)
    rank = np.zeros(len(text), np.int32)
    view = np.lib.stride_tricks.sliding_window_view(text, middle)
    strings = np.ascontiguousarray(view[sample]).view(f"V{middle}").ravel()
    rank[sample] = np.unique(strings, return_inverse=True)[1]
    while len(order):
        new = np.append(True, group[order][1:] != group[order][:-1])
        lead = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        shift = _shift[at[order] % PERIOD, at[lead] % PERIOD]
        equal = rank[at[order] + shift] == rank[at[lead] + shift]
        again[order[equal & ((doc[order] != doc[lead]) | (start[order] != start[lead]))]] = True
        order = order[~equal]
    return again


def spans(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring starts as (doc, first, end)."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)]
    cut = np.flatnonzero(new)
    last = np.append(cut[1:], len(doc))[:len(cut)] - 1
    return doc[cut], start[cut], start[last] + 1


def _buckets(batch: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    """The batch's buckets by part, and a row that describes its documents."""
    data, offsets = flat_bytes(batch.column("text"))
    ids = batch.column("id").to_numpy()
    found = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        bucket, _, _, twice = runs(data[a:b])
        distinct, own = np.unique(bucket, return_inverse=True)
        found.append((distinct, np.bincount(own, 1 + twice, len(distinct)) > 1))
    keys, several = (np.concatenate(x) for x in zip(*found))
    owner = np.repeat(ids, [len(f[0]) for f in found])
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange((1 << bits) + 1))
    shas = "".join(hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])).encode()
    rows = [(-1 - int(ids[0] % (1 << bits)), blob(ids), blob(np.diff(offsets)), shas, b"")]
    for p in range(1 << bits):
        own = order[cuts[p]:cuts[p + 1]]
        who, count = np.unique(owner[own], return_counts=True)
        own = own[np.argsort(owner[own], kind="stable")]
        rows.append((p, blob(who), blob(count), blob((keys[own] << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)), blob(several[own])))
    kinds = [pa.int64()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["part", *"abcd"])


def _seen_twice(table: pa.Table) -> pa.Table:
    """For each document, the buckets that hold more than one run of passages; descriptions pass through."""
    names = ["id", "n_bytes", "sha", "keys"]
    ids, sizes = joined(table.column("a"), np.int64), joined(table.column("b"), np.int64)
    if table.column("part")[0].as_py() < 0:
        text = b"".join(x.as_py() for x in table.column("c")).decode()
        return pa.table([pa.array(ids), pa.array(sizes), pa.array([text[i:i + 64] for i in range(0, len(text), 64)], pa.string()),
                         pa.nulls(len(ids), pa.binary())], names=names)
    keys, several = joined(table.column("c"), np.uint32), joined(table.column("d"), bool)
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    several = several.copy()
    several[order[1:][equal]] = True
    several[order[:-1][equal]] = True
    keys, owner = keys[several], owner[several]
    cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table([pa.array(ids[full]), pa.nulls(len(full), pa.int64()), pa.nulls(len(full), pa.string()),
                     pa.array([blob(keys[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())], names=names)


def _passages(batch: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    """Resolve repeats within blocks of documents; send the text of the rest by part."""
    data, offsets = flat_bytes(batch.column("text"))
    ids, keys, rows, i = batch.column("id").to_numpy(), batch.column("keys"), [], 0
    while i < len(ids):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, side="right")) - 1)
        rows += _block(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ids[i:j], keys[i:j], bits)
        i = j
    kinds = [pa.int64()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["part", *"abcd"])


def _block(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, keys: pa.Array, bits: int) -> list[tuple]:
    parts = []
    for i, own in enumerate(keys):
        bucket, first, end, _ = runs(data[offsets[i]:offsets[i + 1]])
        wanted = np.unique(np.concatenate([np.frombuffer(k.as_buffer(), np.uint32) for k in own.values]))
        keep = np.isin((bucket << np.uint64(bits) >> np.uint64(32)).astype(np.uint32), wanted)
        parts.append((bucket[keep], first[keep], end[keep], np.full(keep.sum(), i)))
    bucket, first, end, own = (np.concatenate(x) for x in zip(*parts))
    size = end - first
    start, row = spread(first, size), np.repeat(own, size)
    again = repeats(data, offsets[row] + start, ids[row], start)
    rows = [(-1 - int(ids[0] % (1 << bits)), *map(blob, spans(ids[row[again]], start[again])), b"")]
    part = np.repeat((bucket >> np.uint64(64 - bits)).astype(np.int64), size)
    left = np.flatnonzero(~again)
    left = left[np.argsort(part[left], kind="stable")]
    cuts = np.searchsorted(part[left], np.arange((1 << bits) + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        some = left[cuts[p]:cuts[p + 1]]
        doc, a, b = spans(row[some], start[some])
        rows.append((int(p), blob(ids[doc]), blob(a), blob(b), blob(data[spread(offsets[doc] + a, b - a + LENGTH - 1)])))
    return rows


def _resolved(table: pa.Table) -> pa.Table:
    doc, first, end = (joined(table.column(c), np.int64) for c in "abc")
    if table.column("part")[0].as_py() >= 0:
        text, size = joined(table.column("d"), np.uint8), end - first
        begin = np.cumsum(size + LENGTH - 1) - size - LENGTH + 1
        owner, start = np.repeat(doc, size), spread(first, size)
        again = repeats(text, spread(begin, size), owner, start)
        doc, first, end = spans(owner[again], start[again])
    return pa.table([pa.array(x, pa.int64()) for x in (doc, first, end)], names=["id", "first", "end"])


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flat_bytes(batch.column("text"))
    rows = []
    for i, found in enumerate(batch.column("found").to_pylist()):
        text = data[offsets[i]:offsets[i + 1]]
        change = np.zeros(len(text) + 1, np.int64)
        for x in found or ():
            change[x["first"]] += 1
            change[min(len(text), x["end"] + LENGTH - 1)] -= 1
        gone = np.cumsum(change[:-1]) > 0
        n_spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        rows.append((len(text), int(gone.sum()), n_spans, hashlib.sha256(text[~gone].tobytes()).hexdigest(), text[~gone].tobytes()))
    kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(x, k) for x, k in zip(zip(*rows), kinds)]],
                                      names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """For each input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Documents count in order of doc_id, those without one last.  Rows that repeat an id count as the same
    document, so equal passages at the same place in them all stay.  Null and empty texts have no bytes.  With
    ``keep_text``, returns doc_id and the remaining bytes of the documents that lost some instead.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, max(2, int(np.ceil(np.log2(max(1, total / PART_BYTES))))))
    fields = "part long, a binary, b binary, c binary, d binary"
    seen = stored(map_batches(rows, lambda b: _buckets(b, bits), fields).groupBy("part").applyInArrow(
        _seen_twice, "id long, n_bytes long, sha string, keys binary"), "repeat-buckets")
    keys = seen.filter("keys is not null").groupBy("id").agg(F.collect_list("keys").alias("keys"))
    suspects = stored(rows.join(keys, "id"), "repeat-suspects")
    found = stored(map_batches(suspects, lambda b: _passages(b, bits), fields).groupBy("part").applyInArrow(
        _resolved, "id long, first long, end long"), "repeat-spans")
    each = found.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("found"))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = map_batches(suspects.select("id", "text").join(each, "id"), _cut, schema)
    doc_id = F.when(F.col("id") != LAST, F.col("id")).alias("doc_id")
    if keep_text:
        return cut.select(doc_id, "kept")
    whole = seen.filter("n_bytes is not null").join(each.select("id"), "id", "left_anti").select(
        doc_id, "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("sha").alias("kept_sha256"))
    return whole.union(cut.select(doc_id, "n_bytes", "n_removed", "n_spans", "kept_sha256"))
