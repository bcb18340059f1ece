"""License scan: templates with optional and replaceable regions, matched word by word.

A template spells out the wording that must stand in the text.  ``(words)`` may be missing, and ``<n>``
stands for up to n words of any kind (a name, a year, a program).  Each template becomes an automaton over
words.  A text gets the template's label when the mandatory wording occurs exactly, in order.  Plain
license names are found too, with their places.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalmart.llm.texts import LOWER, flat_bytes, map_batches, word_bounds

# Words are runs of digits, letters a-z (after lower-casing A-Z) and anything beyond ASCII.
GAPS = np.ones(256, bool)
GAPS[48:58] = GAPS[65:91] = GAPS[97:123] = GAPS[128:] = False

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TEMPLATES = {
    "apache-2.0": [
        "licensed under (the terms of) the apache license version 2 0",
        "licensed under the apache license version 2 0 the license you may not use <3> except in compliance with the license",
    ],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of <6> and associated "
        "documentation files <4> to deal in <4> without restriction",
        "(released) (licensed) (distributed) under the (terms of the) mit license",
    ],
    "isc": ["permission to use copy modify and (or) distribute this software for any purpose with or without fee is hereby granted"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"],
    "gpl": [
        "you can redistribute it and or modify it under the terms of the gnu (lesser) (affero) general public license",
        "under the (terms of the) gnu (lesser) (affero) general public license (version) (v2) (v3) (2) (3)",
    ],
    "mpl-2.0": ["subject to the terms of the mozilla public license v 2 0"],
    "cc-by": ["licensed under (a) (the) cc by (4) (3) (0)", "licensed under a creative commons attribution <3> license"],
    "cc-by-nc": ["licensed under (a) (the) cc by nc"],
    "cc-by-sa": ["licensed under (a) (the) cc by sa"],
    "public-domain": ["this is free and unencumbered software released into the public domain"],
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Template:
    """A chain of words; ``skip`` marks optional ones, a number allows that many words of any kind."""

    def __init__(self, text: str):
        self.steps: list[tuple[bytes | None, bool]] = []
        for part in re.findall(r"\([^)]*\)|<\d+>|[^\s()<>]+", text):
            if part[0] == "<":
                self.steps += [(None, True)] * int(part[1:-1])
            elif part[0] == "(":
                self.group(part[1:-1].encode().split())
            else:
                self.steps.append((part.encode(), False))
        self.first = {word for word, _ in (self.steps[i] for i in self.reach({0})) if word}

    def group(self, words: list[bytes]) -> None:
        # an optional region is skipped as a whole: a jump over it is kept at its first word
        self.jumps = getattr(self, "jumps", {})
        self.jumps[len(self.steps)] = len(self.steps) + len(words)
        self.steps += [(word, False) for word in words]

    def reach(self, states: set[int]) -> set[int]:
        """These states and those that follow without reading a word."""
        todo, seen = list(states), set()
        while todo:
            at = todo.pop()
            if at in seen:
                continue
            seen.add(at)
            if at < len(self.steps) and self.steps[at][1]:
                todo.append(at + 1)
            if at in getattr(self, "jumps", {}):
                todo.append(self.jumps[at])
        return seen - {len(self.steps)} if len(self.steps) not in seen else seen

    def found(self, words: list[bytes], starts: list[int]) -> bool:
        """Whether the template matches from one of the places ``starts``."""
        for at in starts:
            states = self.reach({0})
            for word in words[at:]:
                states = self.reach({i + 1 for i in states if i < len(self.steps) and self.steps[i][0] in (None, word)})
                if len(self.steps) in states:
                    return True
                if not states:
                    break
        return False


def hint(phrases: dict[str, str], templates: dict[str, list[str]]) -> re.Pattern[bytes]:
    """Finds at least one word in each text that has a phrase or template: the longest that each of them needs."""
    needed = [p.encode().split() for p in phrases]
    needed += [re.sub(r"\([^)]*\)|<\d+>", " ", t).encode().split() for texts in templates.values() for t in texts]
    longest = sorted({max(words, key=len, default=b"") for words in needed})
    return re.compile(b"|".join(longest) if b"" in longest else
                      rb"(?<![0-9a-z\x80-\xff])(?:" + b"|".join(longest) + rb")(?![0-9a-z\x80-\xff])")


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Labels of each text, with the places of plain names.

    One row for each input row.  A null text counts as empty: no words, no labels, score 0.  ``score`` is
    1 if a template matches, 0.5 if only a name occurs.
    """
    gap = rb"[^0-9a-z\x80-\xff]+"
    names = [(re.compile(rb"(?<![0-9a-z\x80-\xff])" + gap.join(p.encode().split()) + rb"(?![0-9a-z\x80-\xff])"), label)
             for p, label in phrases.items()]
    compiled = [(Template(t), label) for label, texts in templates.items() for t in texts]
    likely = hint(phrases, templates)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_bytes(batch.column("text"))
        data = LOWER[data]
        starts, _, first = word_bounds(data, offsets, GAPS)
        rows = []
        for i in range(batch.num_rows):
            text = data[offsets[i]:offsets[i + 1]].tobytes()
            places, base, labels = [], set(), set()
            if likely.search(text):
                for pattern, label in names:
                    for m in pattern.finditer(text):
                        places.append(int(np.searchsorted(starts, offsets[i] + m.start()) - first[i]))
                        base.add(label)
                words = _WORD.findall(text)
                where: dict[bytes, list[int]] = {}
                wanted = set().union(*(t.first for t, _ in compiled))
                for k, word in enumerate(words):
                    if word in wanted:
                        where.setdefault(word, []).append(k)
                labels = {label for t, label in compiled if t.found(words, sorted(k for w in t.first for k in where.get(w, ())))}
            rows.append((int(first[i + 1] - first[i]), len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if labels else 0.5 * bool(base)))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = [pa.array(x, k) for x, k in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], names=[
            "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return map_batches(docs.select("doc_id", "text"), work,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                       "labels string, score double")
