"""Near-duplicate documents: Jaccard join on word n-grams, with the n-gram order cut into fragments.

1. The order of all n-grams is cut into fragments, and each fragment is looked at by itself: which of its
   n-grams occur in one set only?  The answers go back to the documents' batches, one bit for each n-gram.
   A document needs 80% of its n-grams elsewhere to have a partner, so most documents end here.
2. For the rest, n-grams are ordered by frequency.  Two similar sets share one of their rarest (the prefix).
   Documents that share it are first compared with the one whose n-grams are the most usual and a few others.
   Only those that are still in different groups are then compared with each other, and only by the first
   n-gram they can have in common: the rarer ones before it count as differences.  So a large group of near
   copies does not cause all of its pairs.
3. A pair's overlap is counted in each fragment separately and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalmart.llm.components import components
from vitalmart.llm.tables import stored
from vitalmart.llm.texts import blob, by_size, flat_bytes, joined, map_batches, mix, span_hashes, word_bounds

WORDS = 5
PART_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
FRAGMENTS = 4
OTHERS = 3
MARKS = 1 << 25  # bits, 4 MB


def shingle_sets(column: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, sorted, end to end; and where each text's begin.

    A text with fewer words gives one hash of all of them, and one without words gives none.
    """
    data, offsets = flat_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    grams = words.copy()
    for k in range(1, size):
        grams[:-k or None] = mix(grams[:-k or None]) + words[k:] if len(words) > k else grams[:0]
    grams = mix(grams)
    sets = []
    for i, j in zip(first[:-1], first[1:]):
        if j - i >= size:
            sets.append(np.unique(grams[i:j - size + 1]))
        elif j > i:
            value = words[i:i + 1]
            for k in range(i + 1, j):
                value = mix(value) + words[k:k + 1]
            sets.append(mix(value + np.uint64(j - i)))
        else:
            sets.append(words[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def digests(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit fingerprints of each set."""
    out = []
    for seed in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(seed * 0x5851F42D4C957F2D)))])
        out.append((sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.uint64).view(np.int64))
    return out[0], out[1]


def _lists(batch: pa.RecordBatch, bits: int, name: int) -> pa.RecordBatch:
    """One row that describes the batch's documents, and one for each fragment with its n-grams.

    N-grams that one set of the batch has are listed; the first row tells whose they are, fragment by fragment.
    Those that several have are counted here, and listed so that other batches learn of them.
    """
    grams, bounds = shingle_sets(batch.column("text"))
    one, two = digests(grams, bounds)
    sizes = np.diff(bounds)
    _, keep, own = np.unique(one, return_index=True, return_inverse=True)
    kept = np.repeat(np.isin(np.arange(len(one)), keep), sizes)  # one document of each set
    owner = np.repeat(np.arange(len(one), dtype=np.uint32), sizes)[kept]
    grams = grams[kept]
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    alone = new.copy()
    alone[:-1] &= new[1:]
    here = np.bincount(owner[order[~alone]], minlength=len(one))[keep[own]]
    single, owner, common = ranked[alone], owner[order[alone]], ranked[new & ~alone]
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    cuts, ends = (np.append(np.searchsorted(x, edges), len(x)) for x in (single, common))
    short = [(x >> np.uint64(32 - bits)).astype(np.uint32) for x in (single, common)]
    ids = batch.column("doc_id").cast(pa.int64()).fill_null(-1 << 63).to_numpy(zero_copy_only=False)
    rows = [(-1 - name, name, 0, *map(blob, (one, two, sizes, here, ids, owner)))]
    rows += [(p, name, int(cuts[p + 1] - cuts[p]), blob(short[0][cuts[p]:cuts[p + 1]]), blob(short[1][ends[p]:ends[p + 1]]), *[b""] * 4)
             for p in np.flatnonzero(np.diff(cuts) + np.diff(ends)).tolist()]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 6
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["part", "batch", "n", *"abcdef"])


def _shared_in_part(table: pa.Table) -> pa.Table:
    """For each batch, one bit for each n-gram listed: whether another set has it too; documents pass through."""
    if table.column("part")[0].as_py() < 0:
        return table
    grams, common = joined(table.column("a"), np.uint32), joined(table.column("b"), np.uint32)
    distinct, own, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = ((times > 1) | np.isin(distinct, common))[own]
    cuts = np.cumsum([0, *table.column("n").to_pylist()])
    table = table.set_column(3, "a", pa.array([blob(np.packbits(shared[i:j])) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()))
    return table.set_column(4, "b", pa.array([b""] * len(table), pa.binary()))


def _shared_in_batch(table: pa.Table) -> pa.Table:
    """Each document of a batch with the number of its n-grams that another set has too."""
    table = table.sort_by("part")
    one, two, sizes, here, ids = (joined(table.column(c).slice(0, 1), np.int64) for c in "abcde")
    owner = joined(table.column("f").slice(0, 1), np.uint32)
    bits = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n) for x, n in zip(table.column("a").slice(1), table.column("n").slice(1).to_pylist())]
    elsewhere = np.bincount(owner[np.concatenate(bits).astype(bool)] if bits else owner, minlength=len(one))
    _, keep, own = np.unique(one, return_index=True, return_inverse=True)
    return pa.table([*map(pa.array, (one, here + elsewhere[keep[own]], sizes, two)), pa.array(ids, mask=ids == -1 << 63)],
                    names=["digest", "shared", "n", "digest2", "doc_id"])


def likely(text: DataFrame, chosen: DataFrame) -> DataFrame:
    """All rows whose doc_id stands in ``chosen``, and a few others.

    A bitmap of hashed ids goes to all tasks.  Its size is fixed, so an exact join afterwards moves few texts, however
    many ids there are.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    bits = chosen.groupBy(F.bitmap_bucket_number(mark).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("_bits"))
    placed = text.withColumn("_bucket", F.bitmap_bucket_number(mark)).withColumn("_bit", F.bitmap_bit_position(mark))
    known = F.expr("shiftright(cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int), cast(_bit % 8 as int)) % 2 = 1")
    return placed.join(F.broadcast(bits), "_bucket").filter(known).select(*text.columns)


def linked_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as (doc_id, n, digest, digest2), and the links between different sets as (a, b) of document ids."""
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(30, max(2, int(np.ceil(np.log2(max(1, total / PART_BYTES))))))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (part for batch in batches for part in by_size(batch, BATCH_BYTES) if part.num_rows)
        for name, part in enumerate(slices, TaskContext.get().partitionId() << 32):
            yield _lists(part, bits, name)

    columns = f"part long, batch long, n long, {', '.join(f'{c} binary' for c in 'abcdef')}"
    members = stored(text.mapInArrow(lists, columns).groupBy("part").applyInArrow(_shared_in_part, columns).groupBy("batch").applyInArrow(
        _shared_in_batch, "digest long, shared long, n long, digest2 long, doc_id long"), "shingle-counts")
    least = members.groupBy("digest").agg(F.max("shared").alias("shared"), F.max("n").alias("n"), F.min("doc_id").alias("doc_id"))
    alike = stored(least.filter("n > 0 and 10 * shared >= 8 * n and doc_id is not null").select("doc_id", "digest"), "shingle-candidates")

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, bounds = shingle_sets(batch.column("text"))
        same = digests(grams, bounds)[0] == batch.column("digest").to_numpy()
        values, ids = grams.view(np.int64), batch.column("doc_id").to_pylist()
        rows = []
        for i in np.flatnonzero(same).tolist():  # another row may repeat the id with another text
            doc, own = ids[i], values[bounds[i]:bounds[i + 1]]
            part = own & (FRAGMENTS - 1)
            rows += [(doc, len(own), f, own[part == f]) for f in range(FRAGMENTS)]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
        cells = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(cells, kinds)], names=["doc", "n", "fragment", "grams"])

    chosen = likely(text, alike).join(alike, "doc_id")
    grams = stored(map_batches(chosen, sets, "doc long, n long, fragment int, grams array<long>", BATCH_BYTES)
                   .dropDuplicates(["doc", "fragment"]), "shingle-sets")
    return members, similar(grams)


def similar(grams: DataFrame) -> DataFrame:
    """Links that connect the same sets as all pairs with a Jaccard similarity of 0.8 or more would."""
    each = grams.select("doc", "n", F.explode("grams").alias("gram"))
    often = each.groupBy("gram").agg(F.count("*").alias("df")).filter("df > 1")
    order = each.join(often, "gram").groupBy("doc", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "gram"))).alias("known"), (F.sum("df") / F.col("n")).alias("usual"))
    order = order.withColumn("alone", F.col("n") - F.size("known"))
    prefix = F.floor(F.col("n") - F.ceil(F.col("n") * 8 / 10) + 1 - F.col("alone")).cast("int")
    rare = stored(order.filter(prefix > 0).select(
        "doc", "n", "alone", "usual", F.posexplode(F.slice("known", 1, prefix)["gram"]).alias("before", "gram")).withColumn(
        "before", F.col("before") + F.col("alone")), "shingle-prefixes")
    self_ = F.struct("doc", "n", "alone")
    picks = [F.struct(-F.col("usual"), "doc"), *[F.struct(F.xxhash64("doc", F.lit(i)), "doc") for i in range(OTHERS)]]
    heads = rare.groupBy("gram").agg(F.array_distinct(F.array(*[F.min_by(self_, p) for p in picks])).alias("_near"))
    near = rare.join(heads, "gram").select("doc", "n", "alone", F.explode("_near").alias("o"))
    near = near.select("doc", "n", "alone", F.col("o.doc").alias("doc2"), F.col("o.n").alias("n2"), F.col("o.alone").alias("alone2"))
    links = stored(verified(near.filter(possible("alone")), grams), "shingle-links")
    groups = components(links)
    placed = stored(rare.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "gram", "doc", "n", "before", F.coalesce("component", "doc").alias("component")), "shingle-groups")
    sizes = placed.groupBy("gram", "component").agg(F.count("*").alias("size"), F.min("n").alias("least"))
    main = sizes.groupBy("gram").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("k"), F.min("least").alias("least")).filter("k > 1")
    rest = placed.join(main, "gram").filter("component != main and 9 * (n - before) >= 4 * (n + least)").drop("main", "k", "least")
    other = placed.select("gram", *[F.col(c).alias(f"{c}2") for c in ("doc", "n", "before", "component")])
    apart = rest.join(other, (rest["gram"] == other["gram"]) & (F.col("component") != F.col("component2")) & possible("before"))
    return links.union(verified(apart, grams))


def possible(missing: str) -> Column:
    """Whether sizes, and the n-grams of each set that the other lacks for certain, leave room for a similarity of 0.8.

    Those are the ones that no other set has (``alone``), or all that come before the first common one (``before``).
    """
    most = F.least(F.col("n") - F.col(missing), F.col("n2") - F.col(f"{missing}2"))
    return 9 * most >= 4 * (F.col("n") + F.col("n2"))


def verified(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """Pairs whose overlap, summed over the fragments, reaches 80% of their union.

    The pairs are written first.  Their size is then known, so a few pairs go to the sets of the first
    documents, and only the sets of the second ones are shuffled.
    """
    pairs = stored(pairs.filter("doc != doc2").select(
        F.least("doc", "doc2").alias("a"), F.greatest("doc", "doc2").alias("b")).distinct(), "shingle-pairs")
    left = grams.select(F.col("doc").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("in_a"))
    right = grams.select(F.col("doc").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("in_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("in_a", "in_b")).alias("both"))
    summed = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both"))
    return summed.filter("100 * both >= 80 * (n_a + n_b - both)").select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each input row: doc_id, n_shingles, and the smallest doc_id that it reaches by links.

    Null texts and texts without words have no n-grams and link with nothing.  A row without an id has no
    component.  Rows that repeat an id belong to one document.
    """
    members, links = linked_sets(docs)
    real = members.filter("doc_id is not null")
    heads = members.filter("n > 0 and doc_id is not null").groupBy("digest", "digest2").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("copies"))
    same = real.join(heads.filter("copies > 1"), ["digest", "digest2"]).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    again = real.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    by_set = components(links.union(same.join(again, F.col("a") == F.col("doc_id"), "left_semi")))
    heads = heads.join(by_set, F.col("head") == F.col("node"), "left").select(
        "digest", "digest2", F.coalesce("component", "head").alias("component"))
    out = members.join(heads, ["digest", "digest2"], "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that another one with a smaller id stands for; columns unchanged.

    Rows that repeat an id count once.  Rows without an id are kept.
    """
    others = near_duplicates(docs).filter("component_id != doc_id").select("doc_id").distinct()
    again = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy(F.xxhash64("text"))
    rest = docs.join(others, "doc_id", "left_anti").withColumn("_again", F.row_number().over(again))
    return rest.filter("_again = 1 or doc_id is null").select(*docs.columns)
