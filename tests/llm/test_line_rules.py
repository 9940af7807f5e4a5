"""Counts of the quality rules match a direct count; boilerplate goes and copies stay."""

import random
import re

from emporium.llm.line_rules import apply_line_rules

SCHEMA = "doc_id long, text string, source string, kept string"


def counts(text):
    text = text or ""
    w = text.encode().split()
    w = [x.decode() for x in w]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    twice = {x for x in set(windows) if windows.count(x) > 1}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return {
        "n_words": len(w),
        "word_chars": sum(map(len, w)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, x in enumerate(windows) if x in twice for k in range(3)}),
    }


def test_counts(spark):
    rng = random.Random(2)
    pieces = ["a", "b", "é#", "c|d", " ", "  ", "\n", "\n\n", "\t", "\x0b", " ", "日本", "a b a\n"]
    texts = [None, "", " ", "\n", "a"] + [" ".join(rng.choices(pieces, k=rng.randint(1, 80))) for _ in range(80)]
    rows = apply_line_rules(spark.createDataFrame([(i, t, "h", "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = counts(texts[r["doc_id"]])
        assert {k: r[k] for k in expected} == expected, texts[r["doc_id"]]
        n, again = expected["n_words"], expected["n_repeat_words"]
        assert r["base_failed"] == (n < 50 or 100 * again > 50 * n)


def test_frequent_lines(spark):
    word = (f"w{i}" for i in range(10**9))
    prose = lambda n: " ".join(next(word) for _ in range(n))
    menu = "Home  News\tContact " + prose(57)
    docs = [(i, f"{menu}\n{prose(100 if i % 2 else 20)}", "h" if i < 12 else None, "") for i in range(16)]
    copied = prose(60) + "\n" + prose(60)
    docs += [(100 + i, copied, "h", "") for i in range(12)] + [(100, copied, "h", "")]
    df = spark.createDataFrame(docs, SCHEMA)
    rows = apply_line_rules(df, most_documents=10).collect()
    assert len(rows) == len(docs)
    for r in rows:
        boilerplate = r["source"] == "h" and r["doc_id"] < 12
        assert r["n_removed_words"] == (60 if boilerplate else 0)
        assert (menu in r["clean_text"]) == (r["doc_id"] < 16 and not boilerplate)
        assert r["kept"] == (not boilerplate or r["doc_id"] % 2 == 1)
    assert apply_line_rules(df.limit(0)).count() == 0


def test_pages_with_common_words_are_counted_singly(spark):
    rng = random.Random(3)
    common = "the of and to in is that for it as was with be by on".split()
    menu = "home news contact"
    docs = [(i, f"{menu}\n{' '.join(rng.choices(common, k=80))}", "h", "") for i in range(60)]
    rows = apply_line_rules(spark.createDataFrame(docs, SCHEMA)).collect()
    assert [r["n_removed_words"] for r in rows] == [3] * 60


def test_many_shared_lines_deplete_short_pages(spark):
    """Twelve lines of ten words on 120 pages of one host, beside 60 or 200 words of their own."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(5000)]
    shared = [" ".join(rng.choices(vocabulary, k=10)) for _ in range(12)]
    for own, kept in ((60, False), (200, True)):
        docs = []
        for i in range(120):
            lines = shared + [" ".join(rng.choices(vocabulary, k=10)) for _ in range(own // 10)]
            docs.append((i, "\n".join(lines), "h", ""))
        rows = apply_line_rules(spark.createDataFrame(docs, SCHEMA)).collect()
        assert {(r["n_removed_words"], r["kept"]) for r in rows} == {(120, kept)}


def test_near_copies_are_not_boilerplate(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    docs = []
    for i in range(600):
        w = [x if rng.random() > 0.02 else f"v{rng.randint(0, 10**6)}" for x in base]
        docs.append((i, "\n".join(" ".join(w[k : k + 15]) for k in range(0, 300, 15)), "h", ""))
    rows = apply_line_rules(spark.createDataFrame(docs, SCHEMA)).collect()
    assert all(r["kept"] and r["n_removed_words"] == 0 for r in rows)
