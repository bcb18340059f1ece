"""Corpus operators on small rows built here, against brute-force versions.  All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalmart.llm import (decontaminate, language_model, licenses, main_text, mixing, personal_data, quality, repeated_text,
                           shingle_join, toxicity)

SPACE = "[\x20\x09-\x0d]+"


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}é" if r.random() < 0.1 else f"w{r.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, repeated, near-copied, empty, null and very long texts; a repeated row, a null id, an extra column."""
    base = prose(1, 120).split()
    near = [" ".join(w if k != i * 7 else "changed" for k, w in enumerate(base)) for i in range(6)]
    passage = prose(2, 30)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, prose(3, 60)), (7, prose(3, 60)), (7, prose(3, 60)),
            (None, prose(4, 40)), (8, f"{prose(5, 50)} {passage}"), (9, f"{passage}\n{prose(6, 80)}\n{passage}"), (10, "x" * 350),
            (11, prose(7, 30_000, 9_000)), (12, "ab " * 90), *[(20 + i, t) for i, t in enumerate(near)]]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 6 else None, "kept") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_words string")


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_near_duplicates_match_all_pairs(docs):
    def grams(text):
        w = words(lower(text))
        return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    rows = [(i, grams(t)) for i, t in rows_of(docs)]
    group = {i: i for i, _ in rows if i is not None}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if i is not None and j is not None and a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    want = Counter((i, len(s), group.get(i)) for i, s in rows)
    assert Counter(map(tuple, shingle_join.near_duplicates(docs).collect())) == want
    left = shingle_join.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r[0] for r in left.collect() if r[0]) == sorted({i for i, g in group.items() if i == g})


def test_many_near_copies_do_not_make_all_pairs(spark, monkeypatch):
    r, base = random.Random(8), [f"w{k}" for k in range(150)]
    texts = [" ".join(w if k not in cut else f"v{r.randrange(3)}" for k, w in enumerate(base)) for i in range(240) for cut in [r.sample(range(150), i % 8)]]
    sets = [{tuple(t[k:k + 5]) for k in range(146)} for t in map(str.split, texts)]
    group = list(range(len(sets)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    tables, compared, stored, verified = [], [], shingle_join.stored, shingle_join.verified
    monkeypatch.setattr(shingle_join, "PART_BYTES", 1 << 10)
    monkeypatch.setattr(shingle_join, "stored", lambda df, label: tables.append(stored(df, label)) or tables[-1])
    monkeypatch.setattr(shingle_join, "verified", lambda pairs, grams: compared.append(pairs.count()) or verified(pairs, grams))
    found = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {i: c for i, _, c in found.collect()} == dict(enumerate(group))
    assert tables[0].count() == len(texts)  # whatever the number of fragments
    assert compared[1] < 10 * len(texts)  # left after the first comparisons


def test_texts_without_partners_stay_in_place(spark):
    text = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    chosen = spark.range(0, 20_000, 20).select(F.col("id").alias("doc_id"))
    left = [r[0] for r in shingle_join.likely(text, chosen).collect()]
    assert set(range(0, 20_000, 20)) <= set(left) and len(left) == len(set(left)) < 1_020


def test_few_pairs_do_not_move_all_sets(spark, capsys):
    """The size of a join's result is only guessed before it is written."""
    grams = spark.range(3_000).select(F.col("id").alias("doc"), F.lit(0).alias("fragment"), F.lit(2).alias("n"), F.array("id", F.lit(-1)).alias("grams"))
    grams = shingle_join.stored(grams, "sets")
    one, two = grams.select("doc", "n"), grams.select(F.col("doc").alias("doc2"), "n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        links = shingle_join.verified(one.join(two, "n").filter("doc < 2 and doc2 < 3"), grams)
        links.explain()
        assert links.collect() == []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_repeated_passages_match_brute_force(docs):
    first, want = {}, Counter()
    for i, text in sorted(rows_of(docs), key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if first.setdefault(data[p:p + 100], (i, p)) != (i, p):
                gone[p:p + 100] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_text.without_repeats(docs).collect())) == want


def test_personal_data_spans_and_masks(spark):
    texts = ["a@b.c_d@e.f x@y.z..q@r.s", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111 1111 1111, 4111111111111112",
             "call +1 (017) 555-7713 now", None, "", "a@b." + "c." * 5000 + "d", "9" * 5000, "😀 me@a.bc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("base", F.lit("x"))
    found = personal_data.found(rows.drop("base"))
    got = {r[0]: r[1] for r in found.select("doc_id", personal_data.written(F.col("base"))).collect()}
    assert got[0] == "email:0:5,email:5:11,email:12:17,email:17:24"
    assert got[1] == "ip:0:7,ip:8:15,ip:26:36"
    assert got[2] == "card:0:19" and got[3] == "phone:5:22" and got[4] == got[5] == got[7] == "" and got[8] == "email:2:9"
    masked = personal_data.masked(rows, personal_data.classifier(found))
    out = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.columns == rows.columns and out[3] == "call [phone] now" and out[8] == "😀 [email]" and out[4] is None


def test_quality_counts_and_cutoffs(spark, docs):
    got = quality.judged(quality.measures(docs), {"en": {"symbols": 5}})
    for r in got.collect():
        w = words(r["text"])
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)})
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), repeated)
        assert r["base_failed"] == (len(w) < 10 or 100 * repeated > 20 * len(w)) and r["kept"] != r["base_failed"]
    tail = spark.createDataFrame([(3, 1000), (0, 50), (90, 10_000)], "k long, n long").select(quality.binomial_tail("k", "n", 0.01)).collect()
    exact = [sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) for k, n in ((3, 1000), (0, 50))]
    assert [r[0] for r in tail][:2] == pytest.approx(exact, rel=1e-9)
    good = [(i, prose(i, 30), "en") for i in range(3000)]
    bad = [(i, " ".join(w + "***" for w in prose(i, 30).split()), "en") for i in range(3000, 3400)]
    many = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = many.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    kept = {r[0] for r in quality.accepted(many, labels).select("doc_id").collect()}
    assert kept == set(range(3000))
    assert quality.fit_cutoffs(quality.measures(many), labels.limit(0)) == {}


def test_mix_meets_targets_with_whole_documents(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    got = mixing.mixed(sized).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, len(words(t))) for i, t in rows_of(docs))
    assert {r["copies"] for r in got} <= {0, 1, 2}
    assert mixing.targets({"b": 100, "a": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(166.67, abs=0.01), None: pytest.approx(83.33, abs=0.01)}
    taken = mixing.fit_budget(np.array([3, 5, 7]), np.array([4, 4, 4]), 31)
    assert (taken * [3, 5, 7]).sum() == 31 and (taken <= 4).all()
    assert mixing.fit_budget(np.array([10]), np.array([3]), 7).sum() == 0


def test_licenses(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "an mit license; MIT-License", "This work is licensed under CC BY-NC 4.0.",
             "permission is hereby granted, free of charge, to any person", None]
    got = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (got[0]["base_labels"], got[0]["labels"], got[0]["first_word"]) == ("apache", "apache,apache-2.0", 3)
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (2, 1, 3)
    assert got[2]["labels"] == "cc-by,cc-by-nc" and got[3]["labels"] == "" and got[4]["n_words"] == 0 and got[4]["first_word"] is None


def test_licenses_with_other_wording(spark):
    """Made-up notices: one broken between two words, and wording that only the caller knows."""
    texts = ["This is free and unencumbered software released into the public\n  domain.", "All rights reserved.", "Do as you (really) like with it"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.scan(table).collect()} == {0: "public-domain", 1: "", 2: ""}
    got = licenses.scan(table, {"all rights reserved": "closed"}, {"free": ["do as you <2> like (with it)"]}).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == {0: "", 1: "closed", 2: "free"}


def test_benchmark_passages_with_edits(spark):
    items = [(i, prose(100 + i, 40)) for i in range(20)] + [(99, None), (98, "two words")]
    rows = [(i, f"{prose(i, 50)} {re.sub('[a-z]', lambda m: m[0].upper(), t) if i % 2 else t[:60] + 'x' + t[61:]} {prose(i + 50, 5)}") for i, t in items[:20]]
    rows += [(1000, prose(999, 200)), (1001, None), (1002, "")]
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): (r["first_word"], r["edits"]) for r in found.collect()}
    assert got == {(i, i): (50, 0 if i % 2 else got[i, i][1]) for i in range(20)} and all(e <= 1 for _, e in got.values())


def test_benchmark_passages_at_their_edit_limit(spark):
    """Made-up passages, each with as many random edits as its length allows."""
    r, items, rows = random.Random(3), [(i, prose(300 + i, 40).replace("é", "e")) for i in range(400)], []
    for i, text in items:
        letters = list(text)
        for _ in range((40 - 2 - 1) // 4):
            k = r.randrange(len(letters))
            letters[k:k + r.randrange(2)] = r.choice(["", "x", "y"])
        rows.append((i, f"{prose(i, 20)} {''.join(letters)} {prose(i + 50, 20)}"))
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.filter("doc_id = item_id").count() >= 0.99 * len(items)


def test_short_long_and_repeated_benchmark_items(spark):
    """Items of one and two words stand as whole words; a long item is found by one of its passages."""
    long = prose(7, 1000).split()
    items = [(1, "Zebra"), (2, "red  zebra"), (3, " ".join(long)), (3, "one more wording"), (None, "no id here"), (5, " "), (6, "x" * 300_000)]
    rows = [(10, "a zebra, a ZEBRA and red\tzebra"), (11, "red"), (12, "zebras zebra"), (13, "so " + " ".join(long[500:800])),
            (14, "with ONE more wording, one more wording"), (15, "there is no id here"), (16, "y " + "x" * 300_000), (17, None), (None, "zebra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {tuple(r) for r in decontaminate.leaks(docs.coalesce(1), benchmark).collect()}
    assert {r for r in got if r[1] != 3} == {(10, 1, 3, 0), (10, 2, 5, 0), (12, 1, 1, 0), (15, None, 2, 0), (16, 6, 1, 0), (None, 1, 0, 0)}
    assert {(d, e) for d, i, _, e in got if i == 3} == {(13, 0), (14, 0)}
    kept = decontaminate.clean(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {10, 11, 12, 16, 17, None}


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, prose(i, 40) + (" you idiot scum" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(1500)]
    table = spark.createDataFrame([*rows, (9000, None, None)], "doc_id long, text string, toxic int")
    model, weights = toxicity.train(table.filter("doc_id < 1000").drop("toxic"), table.select("doc_id", "toxic"))
    got = {r[0]: r[1] for r in toxicity.scores(table, model, weights).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, _, y in rows[1000:]) >= 490 and 0 <= got[9000] <= 1


def test_likelihoods_match_counts(docs):
    table = docs.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 4 == 3).alias("held_out"))
    model = language_model.train(table.filter("not held_out"), language_model.vocabulary())
    rows = table.collect()
    count = Counter(w for r in rows if not r["held_out"] for w in [*words(lower(r["text"])), "\n"])
    total, kinds = sum(count.values()), len(count)
    base = lambda t: sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in [*words(lower(t)), "\n"])
    want = Counter((r["doc_id"], len(words(r["text"])) + 1, total, round(base(r["text"]), 4)) for r in rows)
    got = language_model.scores(table, model).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["train_tokens"], round(r["base_score"], 4)) for r in got) == want
    assert all(r["score"] < 0 for r in got)


def test_context_helps_on_unseen_texts(spark):
    """Texts in one of two made-up languages: a model that reads the context beats plain word counts."""
    r = random.Random(8)
    rows = [(i, " ".join(r.choice(["ka", "mo", "ti", "ru"] if i % 2 else ["bel", "dor", "fen", "gus"]) for _ in range(80)), i >= 900) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model = language_model.train(table.filter("not held_out"), language_model.vocabulary())
    base, score = language_model.scores(table, model).filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert base * 0.75 < score < 0


def test_context_tells_single_words(spark):
    """Made-up texts that repeat 200 words in a fixed order: each word but the first follows from the one before."""
    subwords = language_model.vocabulary()
    ring = [w[1:].decode() for w in subwords.ranks if re.fullmatch(rb" [a-z]{4,}", w)][:200]
    rows = [(i, " ".join(ring[(i * 7 + k) % 200] for k in range(150)), i >= 900) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model = language_model.train(table.filter("not held_out"), subwords)
    score, n = language_model.scores(table, model).filter("held_out").agg(F.sum("score"), F.sum("n_tokens")).first()
    assert -0.3 < score / n < 0


def test_words_are_encoded_together(monkeypatch):
    """Many words take one call, and have the same subwords as alone; made-up words, some with unusual white space."""
    subwords = language_model.vocabulary()
    odd = ["the", "na\u00efve", "a\u00a0", "next", "\u3000", "\u3000x", "b\u2028c", "1,234", "x" * 600, "end\x85", "\x1c", "\u4f60\u597d", "..."]
    many = [w.encode() for w in [*odd, *reversed(odd), *prose(9, 500).split()]]
    alone = [subwords.encode([w])[0].tolist() for w in many]
    encoder, texts = language_model._encoders[subwords.key], []
    assert alone == [encoder.encode_ordinary(" " + w.decode()) for w in many]

    class Counting:
        def encode_ordinary(self, text):
            texts.append(text)
            return encoder.encode_ordinary(text)

    monkeypatch.setitem(language_model._encoders, subwords.key, Counting())
    ids, sizes = subwords.encode(many)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == alone
    assert len(texts) < 20


def test_slopes_match_differences():
    """The gradient of the network against small changes of single weights."""
    r = np.random.default_rng(3)
    net = language_model.Attention(np.sort(r.integers(1, 50, 40))[::-1].astype(float))
    net.weights += r.normal(size=len(net.weights)).astype(np.float32) * np.float32(0.2)
    ids = r.integers(0, 40, (70, language_model.WINDOW + 1))
    goal, slopes = ids[:, 1:].ravel(), net.slopes(ids)

    def loss(weights):
        p = net.named(weights)
        return -net.predict(p, net.read(p, ids[:, :-1]), np.arange(len(goal)), goal)[0].mean(dtype=np.float64)

    for way in r.normal(size=(5, len(slopes))).astype(np.float32) * np.float32(0.002):
        assert loss(net.weights + way) - loss(net.weights - way) == pytest.approx(2 * float(slopes @ way), rel=0.02, abs=2e-5)


def test_language_model_reads_all_texts(spark):
    """Made-up texts of one word each, all different: none may be left out."""
    subwords = language_model.vocabulary()
    kinds = [w[1:].decode() for w in subwords.ranks if re.fullmatch(rb" [a-z]{4,}", w)][:9000]
    model = language_model.train(spark.createDataFrame(list(enumerate(kinds)), "doc_id long, text string"), subwords)
    ids, _ = subwords.encode([w.encode() for w in kinds])
    assert len(ids) == len(kinds) > 8000 and (model.index[ids] < len(kinds) + 1).all()
    assert len(set(model.index[ids])) == len(kinds) and model.learned >= 2 * len(kinds)


def test_main_text():
    is_main = main_text.train_tree(main_text.LABELLED)
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy this now</div>
      <article><h1>Head &amp; more</h1><p>Some <b>bold</b>\n text.<p>Short.<div class=comments>I disagree</div></article><footer>&copy; x</footer>"""
    assert main_text.main_text(page, is_main) == "Head & more\nSome bold text.\nShort."
    assert main_text.main_text(None, is_main) == main_text.main_text("<p", is_main) == ""


def test_main_text_inside_wrappers():
    """Made-up pages whose whole content stands in a part named after a sidebar, or in a form."""
    is_main, long = main_text.train_tree(main_text.LABELLED), prose(1, 170)
    page = "<div class='content with-sidebar'><ul><li><a href=/>Home</a></ul><article><p>The story.<div class=comments><article>No!</article></div></article></div>"
    assert main_text.main_text(page, is_main) == "The story."
    assert main_text.main_text(f"<form><p><a href=/>Home</a><p>{long}<p>Send</form>", is_main) == long


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert shingle_join.near_duplicates(none).count() == repeated_text.without_repeats(none).count() == licenses.scan(none).count() == 0
    assert quality.accepted(none, labels).count() == 0
    assert mixing.mixed(none.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))).count() == 0
    assert decontaminate.leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    model, weights = toxicity.train(none, labels)
    assert toxicity.scores(none, model, weights).count() == 0
    held = none.select("doc_id", "text", F.lit(False).alias("held_out"))
    assert language_model.scores(held, language_model.train(held, language_model.vocabulary())).count() == 0
    assert personal_data.classifier(personal_data.found(none)) is not None
