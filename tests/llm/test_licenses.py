"""The automaton's matching statistics and phrase counts match direct searches."""

import random
import re

from emporium.llm.licenses import PHRASES, TEMPLATES, Automaton, all_templates, find_licenses


def test_matching_statistics():
    rng = random.Random(6)
    for _ in range(300):
        templates = {str(i): rng.choices(range(3), k=rng.randint(2, 12)) for i in range(3)}
        phrases = [(rng.choices(range(3), k=rng.randint(2, 4)), "p") for _ in range(2)]
        known = {tuple(t[a:b]) for t in [*templates.values(), *(p for p, _ in phrases)] for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        text = rng.choices(range(4), k=25)
        automaton = Automaton(templates, phrases)
        for i, (state, size) in enumerate(automaton.read(text)):
            assert size == max((k for k in range(i + 2) if not k or tuple(text[i + 1 - k : i + 1]) in known))
            ending = sorted(len(p) for p, _ in phrases if text[max(0, i + 1 - len(p)) : i + 1] == p)
            assert sorted(k for k, _ in automaton.states[state].phrases if k <= size) == ending
            for name, end in automaton.states[state].ends.items():
                assert size == 0 or templates[name][end - size : end] == text[i + 1 - size : i + 1]


def test_documents(spark):
    rng = random.Random(8)
    pieces = ["CC", "by", "general", "Public", "license", "all rights", "reserved.", "All", "x", "of the", TEMPLATES["mit"], "cc-by"]
    docs = [(i, " ".join(rng.choices(pieces, k=rng.randint(1, 30))), "x") for i in range(200)] + [(900, None, "x"), (901, "", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, SPANS string")
    rows = {r["doc_id"]: r for r in find_licenses(df).collect()}
    for i, text, _ in docs:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(a, label) for p, label in PHRASES.items() for a in range(len(w)) if w[a : a + len(p.split())] == p.split()]
        r = rows[i]
        assert (r["n_words"], r["n_phrases"], r["phrase_labels"]) == (len(w), len(places), sorted({x for _, x in places}))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert ("mit" in [s["label"] for s in r["spans"]]) == (TEMPLATES["mit"] in (text or ""))
    assert find_licenses(df.limit(0)).count() == 0


def test_notices_headers_and_partial_texts(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    whole = {label: texts[-1] for label, texts in all_templates().items()}
    texts = {
        "Released under the MIT License.": ["mit"],
        header: ["gpl-3"],
        header.replace("version 3", "version 2"): ["gpl-2"],
        whole["mit"].split("\n", 1)[1]: ["mit"],
        whole["isc"]: ["isc"],
        whole["mpl-1.1"]: ["mpl-1.1"],
        "Released under the terms of the house.": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["label"] for s in r["spans"]] for r in find_licenses(df).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
