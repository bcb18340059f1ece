"""Packed token sequences give back every document, waste nothing and keep most documents whole.  All texts are made up."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitalmart.llm import packing


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_round_trip(spark, folder, monkeypatch):
    r = random.Random(2)
    texts = [" ".join(r.choice(["lorem", "ipsum", "dolor", "größe", "1", "'s", "\n\n"]) for _ in range(int(r.paretovariate(1) * 40) % 6000)) for _ in range(400)]
    texts += [None, "", " ", "a<|endoftext|>b", "long words " * 60_000, "x" * 70_000, " " * 1_200_000] + ["the same text again and again " * 50] * 300
    rows = [(i if i != 5 else None, t, "kept out") for i, t in enumerate(texts)] + [(6, texts[6], "")]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = sorted(((-1 if i is None else i), tuple(plain.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, _ in rows)
    got = packing.packed(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), folder).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in got:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        docs[-1 if p["doc_id"] is None else p["doc_id"]].append((p["start"], p["doc_tokens"], tuple(ids)))
    for pieces in sequences.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert total <= 2048 and total & (total - 1) == 0
    again = docs.pop(6)
    assert len(again) == 2 and again[0] == again[1]
    joined = [(i, sum((ids for *_, ids in sorted(parts)), ())) for i, parts in docs.items()] + [(6, again[0][2])] * 2
    assert sorted(joined) == want
    assert sum(len(n) < 2048 for n in sequences.values()) and sum(sum(n for _, n in p) < 2048 for p in sequences.values()) <= 3 * 11


def test_short_documents_stay_whole():
    r = random.Random(4)
    sizes = np.array([r.randrange(1, 1500) for _ in range(3000)])
    sequences = list(packing.windows(sizes))
    pieces = [p for s in sequences for p in s]
    assert sum(n for *_, n in pieces) == sizes.sum()
    assert len(pieces) < 1.03 * len(sizes)


def test_best_filling_matches_brute_force():
    r = random.Random(6)
    for _ in range(300):
        counts, room = np.zeros(60, int), r.randrange(1, 90)
        for _ in range(r.randrange(0, 6)):
            counts[r.randrange(1, 60)] += r.randrange(1, 4)
        sums = {0}
        for n in np.repeat(np.arange(60), counts):
            sums |= {s + n for s in sums if s + n <= room}
        used = packing.fullest(counts, [n for n in range(59, 0, -1) if counts[n] and n <= room], room)
        assert sum(used) == max(sums) and all(used.count(n) <= counts[n] for n in used)


def test_long_texts_are_cut_where_tokens_begin(folder, monkeypatch):
    text = "One 'two'  three\n four's 55 six, " * 40
    whole = packing.token_ids(folder, text)
    monkeypatch.setattr(packing, "LONG_TEXT", 7)
    assert len(list(packing.pieces_at_blanks(text))) > 50
    assert (packing.token_ids(folder, text) == whole).all()
    assert packing.token_ids(folder, "").size == 0
