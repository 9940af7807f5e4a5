"""Recognising licence notices with a generalised suffix automaton over their words.

The automaton accepts every run of words of every template. Read word by word, it gives for each
place of a document the longest run that ends there and stands in some template (the matching
statistics). Long runs of one template are chained in order into spans, and the share of the
template that a span covers is its score. Complete key phrases are counted on the way.

Only stretches in which every two neighbouring words also neighbour in a template are read; other
places cannot hold a run of two words.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.text import ALPHANUMERIC, add_columns, column, window_hashes, words
from emporium.sources.tables import read_table

#: Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Openings of common notices.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

_FREE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)

#: Short notices and file headers.
NOTICES = {
    "agpl-3": [_FREE.format("Affero General Public License", "3"), "GNU Affero General Public License"],
    "apache": ["the Apache License", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["the BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "2-clause BSD license", "3-clause BSD license",
            "SPDX-License-Identifier: BSD"],
    "gpl-2": [_FREE.format("General Public License", "2"), "GNU General Public License version 2", "SPDX-License-Identifier: GPL-2.0"],
    "gpl-3": [_FREE.format("General Public License", "3"), "GNU General Public License version 3", "SPDX-License-Identifier: GPL-3.0"],
    "isc": ["the ISC License", "SPDX-License-Identifier: ISC"],
    "lgpl-2.1": [_FREE.format("Lesser General Public License", "2.1"), "SPDX-License-Identifier: LGPL-2.1"],
    "lgpl-3": [_FREE.format("Lesser General Public License", "3"), "SPDX-License-Identifier: LGPL-3.0"],
    "mit": ["the MIT License", "SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "mpl-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "SPDX-License-Identifier: MPL-1.1"],
}

LONG = 3
MOST_GAP = 20
LEAST_COVER = 0.6
#: So many words of a template are enough, whatever their share of it.
LEAST_WORDS = 25
#: Shorter templates must be found whole.
SHORT = 7


def all_templates() -> dict[str, list[str]]:
    """The openings, short notices, file headers and whole texts of each licence."""
    out = {label: [text] for label, text in TEMPLATES.items()}
    for label, texts in NOTICES.items():
        out.setdefault(label, []).extend(texts)
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        out.setdefault(file.stem, []).append(file.read_text(encoding="utf-8", errors="replace"))
    return out


def _chosen(spans: dict[tuple[str, int], tuple[float, int, int, int]], sizes: dict[tuple[str, int], int]) -> list[tuple]:
    """One span for each label, sorted; where spans overlap, the one with the most words of its template."""
    found: dict[str, tuple] = {}
    taken: list[tuple[int, int]] = []
    for name, (share, first, last, n) in sorted(spans.items(), key=lambda x: (-x[1][3], -x[1][0], x[0])):
        enough = share >= (1 if sizes[name] < SHORT else LEAST_COVER) or n >= LEAST_WORDS
        if enough and all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            found.setdefault(name[0], (name[0], share, first, last, n))
    return [found[label] for label in sorted(found)]


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: dict[str, int] = field(default_factory=dict)
    phrases: list[tuple[int, str]] = field(default_factory=list)


class Automaton:
    """All runs of words of several token sequences, each with the templates that hold it."""

    def __init__(self, templates: dict[str, list[int]], phrases: list[tuple[list[int], str]]) -> None:
        self.states = [State(0)]
        self.sizes = {name: len(tokens) for name, tokens in templates.items()}
        for name, tokens in [*templates.items(), *((None, tokens) for tokens, _ in phrases)]:
            last = 0
            for at, token in enumerate(tokens):
                last = self._extend(last, token)
                state = last
                while name and state > 0 and name not in self.states[state].ends:
                    self.states[state].ends[name] = at + 1
                    state = self.states[state].link
        at_phrase: dict[int, list[tuple[int, str]]] = {}
        for tokens, label in phrases:
            state = 0
            for token in tokens:
                state = self.states[state].next[token]
            at_phrase.setdefault(state, []).append((len(tokens), label))
        for i in sorted(range(1, len(self.states)), key=lambda i: self.states[i].length):
            self.states[i].phrases = self.states[self.states[i].link].phrases + at_phrase.get(i, [])

    def _extend(self, last: int, token: int) -> int:
        """The state of the run that ends in ``last``, one token longer; new states are made as needed."""
        known = self.states[last].next.get(token)
        if known is not None:
            return known if self.states[known].length == self.states[last].length + 1 else self._split(last, known, token)
        new = len(self.states)
        self.states.append(State(self.states[last].length + 1))
        while last >= 0 and token not in self.states[last].next:
            self.states[last].next[token] = new
            last = self.states[last].link
        if last < 0:
            self.states[new].link = 0
        else:
            known = self.states[last].next[token]
            exact = self.states[known].length == self.states[last].length + 1
            self.states[new].link = known if exact else self._split(last, known, token)
        return new

    def _split(self, before: int, state: int, token: int) -> int:
        """A state for the shorter runs of ``state`` alone."""
        old, short = self.states[state], len(self.states)
        self.states.append(State(self.states[before].length + 1, old.link, dict(old.next), dict(old.ends)))
        old.link = short
        while before >= 0 and self.states[before].next.get(token) == state:
            self.states[before].next[token] = short
            before = self.states[before].link
        return short

    def read(self, tokens: list[int]) -> list[tuple[int, int]]:
        """After each token: the state, and the length of the longest run that ends there."""
        out, state, size = [], 0, 0
        for token in tokens:
            while state and token not in self.states[state].next:
                state = self.states[state].link
                size = self.states[state].length
            if token in self.states[state].next:
                state, size = self.states[state].next[token], size + 1
            out.append((state, size))
        return out

    def spans(self, runs: list[tuple[int, int, int]]) -> dict[str, tuple[float, int, int, int]]:
        """For each template its best chain of runs ``(end, state, size)``: covered share, first and last word, words covered."""
        open_chains: dict[str, tuple[int, int, int, int]] = {}
        best: dict[str, tuple[float, int, int, int]] = {}
        for end, state, size in runs:
            for name, place in self.states[state].ends.items():
                covered, reached, first, last = open_chains.get(name, (0, 0, 0, -MOST_GAP - 1))
                if place <= reached or end - size > last + MOST_GAP:
                    covered, reached, first = 0, 0, end - size
                covered += min(size, place - reached)
                open_chains[name] = (covered, place, first, end)
                if (share := covered / self.sizes[name]) > best.get(name, (0.0,))[0]:
                    best[name] = (share, first, end - 1, covered)
        return best


def find_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    phrases: dict[str, str] = PHRASES,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words``, phrase counts and places, and the licence ``spans`` of each text.

    ``n_phrases`` counts all places of ``phrases`` (two words or more each), ``first_word`` and
    ``last_word`` are the smallest and largest word number where one starts, and ``phrase_labels`` what
    they stand for. ``spans`` holds a label, the share of its template found, the first and last
    word, and how many words of the template were found. ``templates`` are texts for each label, by default
    those of ``all_templates``. Null and empty texts have no words. Columns of ``docs`` named as the added ones are replaced.
    """
    named_texts = {(label, i): t for label, ts in (templates or all_templates()).items() for i, t in enumerate(ts)}
    texts = [*named_texts.values(), *phrases]
    w = words(pa.array(texts), ALPHANUMERIC, lower=True)
    tokens = [w.hash[a:b].tolist() for a, b in zip(w.first[:-1], w.first[1:])]
    named = list(zip(tokens[len(named_texts) :], phrases.values()))
    if any(len(t) < 2 for t in tokens):
        raise ValueError("templates and phrases need two words or more")
    automaton = Automaton(dict(zip(named_texts, tokens)), named)
    pairs = np.unique(window_hashes(w.hash, 2)[w.windows(2)])
    openings = np.unique([window_hashes(np.array(t, np.uint64), 2)[0] for t, _ in named] or np.zeros(0, np.uint64))

    def find(run: pa.RecordBatch) -> dict[str, pa.Array]:
        w = words(column(run, "text"), ALPHANUMERIC, lower=True)
        pair = window_hashes(w.hash, 2) if len(w.hash) else w.hash
        maybe = np.zeros(1 << 16, bool)
        maybe[pairs >> np.uint64(48)] = True
        at = np.flatnonzero(maybe[pair >> np.uint64(48)] & w.windows(2))
        at = at[np.isin(pair[at], pairs)]
        begin = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1] + 1])[: len(at)])
        stop = np.append(begin, len(at))[1:]
        opened = np.concatenate([[0], np.cumsum(np.isin(pair[at], openings))])
        useful = (stop - begin + 1 >= LONG) | (opened[stop] > opened[begin])
        places: dict[int, list[tuple[int, str]]] = {}
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for a, b in zip(at[begin[useful]].tolist(), at[stop[useful] - 1].tolist() if useful.any() else []):
            text = int(np.searchsorted(w.first, a, "right")) - 1
            a0 = a - int(w.first[text])
            read = automaton.read(w.hash[a : b + 2].tolist())
            for i, (state, size) in enumerate(read):
                places.setdefault(text, []).extend(
                    (a0 + i + 1 - k, label) for k, label in automaton.states[state].phrases if k <= size
                )
                if size >= LONG and (i + 1 == len(read) or read[i + 1][1] <= size):
                    runs.setdefault(text, []).append((a0 + i + 1, state, size))
        found = [places.get(i) or [] for i in range(run.num_rows)]
        spans = [automaton.spans(runs[i]) if i in runs else {} for i in range(run.num_rows)]
        names = ("label", "share", "first_word", "last_word", "matched_words")
        return {
            "n_words": pa.array(w.counts),
            "n_phrases": pa.array([len(x) for x in found], pa.int64()),
            "first_word": pa.array([min(x)[0] if x else None for x in found], pa.int64()),
            "last_word": pa.array([max(x)[0] if x else None for x in found], pa.int64()),
            "phrase_labels": pa.array([sorted({y for _, y in x}) for x in found], pa.list_(pa.string())),
            "spans": pa.array(
                [[dict(zip(names, s)) for s in _chosen(x, automaton.sizes)] for x in spans],
                pa.list_(pa.struct(dict(zip(names, (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()))))),
            ),
        }

    added = (
        "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
        "spans array<struct<label:string,share:double,first_word:long,last_word:long,matched_words:long>>"
    )
    return add_columns(docs, find, added, keep=keep)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    found = find_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    labels = F.array_union("phrase_labels", F.transform("spans", lambda s: s["label"]))
    phrase = F.when(F.col("n_phrases") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.concat_ws(",", F.array_sort("phrase_labels")).alias("base_labels"),
        F.concat_ws(",", F.array_sort(labels)).alias("labels"),
        F.greatest(phrase, F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0))).alias("score"),
        "spans",
    )
