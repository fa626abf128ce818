"""Fill-in-the-middle texts against a plain construction with a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

from funnelchurn.llm.fill_in_middle import Boundaries, fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def _expected(doc_id, text: str, plain: int, suffix_first: int) -> tuple:
    ends = [0] + [m.end() for m in UNIT.finditer(text)]
    drawn = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return doc_id, len(ends) - 1, "plain", None, None, text
    before, middle, after = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first:
        return doc_id, len(ends) - 1, "spm", a, b - a, f"<S>{after}<P>{before}<M>{middle}"
    return doc_id, len(ends) - 1, "psm", a, b - a, f"<P>{before}<S>{after}<M>{middle}"


def test_boundaries_of_every_kind_of_container():
    texts = ["", "a", "-", "word " * 9, "a" * 70_000 + "-b", "1" * 140_000, "é" * 65_536 + "x" * 65_536,
             "".join(random.Random(1).choices("ab1", k=200_000))]
    kinds = set()
    for text in texts:
        ends, found = [0] + [m.end() for m in UNIT.finditer(text)], Boundaries(text)
        assert len(found) == len(ends) - 1
        picked = {0, len(found)} | {random.Random(i).randint(0, len(found)) for i in range(300)}
        assert all(found.end(k) == ends[k] for k in picked)
        kinds |= {type(c).__name__ for c in found.containers}
    assert kinds == {"_Array", "_Bitmap", "_Runs"}


def test_texts_are_cut_moved_and_restored(spark):
    texts = [None, "", "one", "Two words.", "with <P> inside", "ends in <", "<S", "naïve 😀 text\n\twith lines ",
             "日本語の文章", "x" * 70_000 + " y"] + [f"Text {i}, of some words." for i in range(200)]
    rows = [(i if i % 50 else None, t, 1, "psm") for i, t in enumerate(texts, 1)] + [(1, None, 1, "psm")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, units int, form string")
    found = fill_in_middle(docs, 7, 30, 40)
    want = [_expected(i, t or "", 30, 40) for i, t, *_ in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    back = found.select("doc_id", restored().alias("text")).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(((i, t or "") for i, t, *_ in rows), key=repr)
    assert fill_in_middle(docs.limit(0)).count() == 0
