"""Corpus operators against brute-force versions on small built tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from funnelchurn.llm.decontamination import find_contamination
from funnelchurn.llm.hashing import word_hashes
from funnelchurn.llm.jaccard_join import jaccard_components
from funnelchurn.llm.lm_scoring import CLASSES, score_documents, train_network
from funnelchurn.llm.packing import best_fit, pack_documents
from funnelchurn.llm.quality_rules import judge_quality
from funnelchurn.llm.secret_scan import crc_base62, scan_secrets
from funnelchurn.llm.source_mixing import mix_sources
from funnelchurn.llm.suffix_dedup import remove_repeated_passages
from funnelchurn.llm.token_counts import count_tokens, piece_encoder, splitter
from funnelchurn.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, node string"
OPERATORS = {
    "tokens": lambda d: count_tokens(d, tokenizer_file(), table_size=50),
    "secrets": scan_secrets,
    "quality": judge_quality,
    "passages": lambda d: remove_repeated_passages(d, 40),
    "near copies": lambda d: jaccard_components(d, 4, 85, 100),
    "contamination": lambda d: find_contamination(
        d, d.selectExpr("doc_id as item_id", "text").where("item_id % 7 = 0")),
    "language model": lambda d: score_documents(d, train_network(d)),
    "toxicity": lambda d: score_toxicity(
        d, train_toxicity(d, d.selectExpr("doc_id", "int(doc_id % 2) as label"))),
}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Invented documents: random ones, copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) for _ in range(300)]

    def some(n):
        return rng.choices(words, k=n)

    passage, base, rows = some(30), some(60), []
    for _ in range(40):
        rows.append(" ".join(some(rng.randint(1, 90))))
    for _ in range(25):
        edited = list(base)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(60)] = rng.choice(words)
        rows.append(" ".join(edited))
    for _ in range(12):
        rows.append(" ".join([*some(20), *passage, *some(rng.randint(0, 20))]).upper())
    rows += [rows[3], rows[3], None, "", " \t\n", "a", "one two three", "a " * 500, "x" * 3000,
             "Σ ΑΣ' b\x0b\x1c\x85   \U0001f600 <|endoftext|> '", "line\nline\n\nline\n"]
    return [*enumerate(rows), (None, rows[41]), (5, rows[5]), (7, "another text under a known id")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(i, t, None if k % 9 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", "?", None)
         for k, (i, t) in enumerate(texts())], SCHEMA).repartition(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(docs, name):
    found = Counter(r["doc_id"] for r in OPERATORS[name](docs).select("doc_id").collect())
    assert found == Counter(i for i, _ in texts())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_token_counts_equal_whole_text_encoding(docs):
    own = Tokenizer.from_file(tokenizer_file())
    expected = Counter((i, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False)))
                       for i, t in texts())
    got = count_tokens(docs, tokenizer_file(), table_size=50)
    assert Counter(map(tuple, got.collect())) == expected


def test_pretokens_of_any_script_encode_like_the_whole_text():
    own = Tokenizer.from_file(tokenizer_file())
    split, encode, rng = splitter(own), piece_encoder(own), random.Random(4)
    letters = "ab Z'sré \n\t\x85\u3000,.—“”Привет мир中文字符🙂\u200dé १२½Ⅷ'll_"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 40)))
        pieces = split(text)
        assert [i for p in pieces for i in encode(p)] == own.encode(
            text, add_special_tokens=False).ids


def test_packing_is_lossless_and_tight(docs):
    own = Tokenizer.from_file(tokenizer_file())
    pieces = defaultdict(list)
    for row in pack_documents(docs, tokenizer_file(), length=64).collect():
        ids = np.frombuffer(row["input_ids"], "<u2")
        ends = row["cumulative_lengths"]
        assert len(ids) == 64 and row["position_resets"] == ends[:-1]
        for k, (doc, first) in enumerate(zip(row["doc_ids"], row["first_tokens"])):
            pieces[doc].append((first, ids[ends[k]:ends[k + 1]].tolist()))
    expected = defaultdict(list)
    for i, t in texts():
        ids = own.encode(t or "", add_special_tokens=False).ids
        expected[i] += [(s, ids[s:s + 64]) for s in range(0, len(ids), 64)]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in expected.items() if v}


def test_best_fit_fills_the_fullest_row_with_room():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    sizes = [random.Random(4).randint(1, 50) for _ in range(400)]
    rows = best_fit(sizes, 50)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert max(sum(sizes[i] for i in row) for row in rows) <= 50
    assert len(rows) <= 1.05 * sum(sizes) / 50 + 1


def test_secrets(spark):
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"  # all credentials here are made up for the test
    good = f"ghp_{body}{crc_base62(body)}"
    text = (f"İ PassWord : 'hunter22' token=abc secret=token=abcdef AKIA{'Q' * 16} AKIA123 "
            f"{'0f' * 12} {'0f' * 11} {good} ghp_{body}000000 api_key=\"abcdefg\"")
    rows = scan_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    found = {r["doc_id"]: [(text[s["start"]:s["end"]], s["kind"]) for s in r["secrets"]]
             for r in rows.collect()}
    assert found[2] == []
    assert found[1] == [
        ("PassWord : 'hunter22", "assign"), ("secret=token=abcdef", "assign"),
        (f"AKIA{'Q' * 16}", "access"), ("0f" * 12, "hex"), (good, "checked"),
        ('api_key="abcdefg', "assign")]


def test_repeated_passages_equal_brute_force(docs):
    size, seen = 40, Counter()
    data = [(i, (t or "").encode()) for i, t in texts()]
    for _, t in data:
        seen.update(t[k:k + size] for k in range(len(t) - size + 1))
    expected = Counter()
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if seen[t[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        expected[i, bytes(b for b, g in zip(t, gone) if not g)] += 1
    got = remove_repeated_passages(docs, size).collect()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in got) == expected
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"])
               for r in got)


@pytest.mark.parametrize("words, part", [(4, 85), (5, 80), (1, 50)])
def test_components_equal_all_pairs(docs, words, part):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    data = []
    for i, t in texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        data.append((i, {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))}
                     if w else set()))
    label = list(range(len(data)))
    for a, (_, x) in enumerate(data):
        for b, (_, y) in enumerate(data[:a]):
            if x and y and 100 * len(x & y) >= part * len(x | y) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if v == old else v for v in label]
    least = {v: min((i for (i, _), u in zip(data, label) if u == v and i is not None), default=None)
             for v in label}
    expected = Counter((i, len(s), least[v]) for (i, s), v in zip(data, label))
    got = jaccard_components(docs, words, part, 100).collect()
    assert Counter(map(tuple, got)) == expected


def test_contamination_equals_brute_force(spark, docs):
    data = texts()
    items = [(1, data[50][1]), (2, " ".join(data[10][1].split()[:7])), (3, None), (4, "a"),
             (5, data[70][1].lower()), (5, data[70][1].lower()), (None, data[12][1]), (6, "Σ ας")]
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))

    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 13])].add(i)
    expected = Counter()
    for i, t in data:
        w, hit, found = split(t), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= own
        expected[i, len(w), len(hit), tuple(sorted(found - {None}))] += 1
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"])))
                   for r in got.collect()) == expected
    assert find_contamination(docs, docs.selectExpr("doc_id item_id", "text").limit(0)).where(
        "n_hit > 0").count() == 0


def test_quality_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(40, 300))).capitalize() + ".", "en", "a")
            for i in range(200)]
    rows += [(1000 + i, " ".join(f"{w}###" for w in rng.choices(words, k=80)), "en", "a")
             for i in range(10)]
    rows += [(2000, "few words", "en", "a"), (2001, "the same eight words again and again and " * 9,
                                             "en", "b")]
    got = {r["doc_id"]: r["kept"] for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        .collect()}
    assert got == {i: i < 1000 for i, *_ in rows}


def test_quality_rejects_junk_that_fills_much_of_a_source(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    rows = [(i, " ".join(f"{w}###" if i % 5 < 2 else w for w in rng.choices(words, k=80)), "en", "a")
            for i in range(300)]
    got = judge_quality(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {i: i % 5 >= 2 for i in range(300)}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    insults = ["dolt", "oafish", "twerp"]  # stand-ins for stronger words
    rows = []
    for i in range(600):
        own = rng.choices(words, k=rng.randint(10, 200))
        if i % 4 == 0:
            own[3:5] = rng.choices(insults, k=2)
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "label"))
    got = score_toxicity(docs, model).where("doc_id >= 400").collect()
    assert sum((r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in got) >= 195


def test_toxicity_knows_rare_insults_and_telling_pairs(spark):
    """Made-up words: 50 insults that stand in one text each of 20, and two words that only tell
    something together."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(5000):
        own, toxic = rng.choices(words, k=20), i % 2
        if i % 4 < 2:
            own += [f"zq{rng.randrange(50)}x"] if toxic else []
        elif i % 8 < 4:
            own += ["north", "south"] if toxic else ["north"]
        else:
            own += [] if toxic else ["south"]
        # toxic texts of the last kind have nothing to tell them by
        rows.append((i, " ".join(own), toxic, i % 4 < 2, i % 8 in (2, 3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, rare boolean, "
                                       "pair boolean")
    model = train_toxicity(docs, docs.where("doc_id < 4000").select("doc_id", "label"))
    got = score_toxicity(docs, model).join(docs, "doc_id").where("doc_id >= 4000").collect()
    for kind in ("rare", "pair"):
        found = [r["score"] > 0.7 for r in got if r[kind] and r["label"]]
        assert sum(found) > 0.8 * len(found), kind
    clean = [r["score"] > 0.7 for r in got if not r["label"]]
    assert sum(clean) < 0.05 * len(clean)


def test_language_model_prefers_ordered_text(spark):
    rng = random.Random(4)
    cycle = ["one", "two", "three", "four", "five", "six", "seven", "eight"]
    rows = [(i, " ".join(cycle[(i + k) % 8] for k in range(400))) for i in range(300)]
    mixed = list(rows[0][1].split())
    rng.shuffle(mixed)
    net = train_network(spark.createDataFrame(rows, "doc_id long, text string").repartition(2))
    scored = score_documents(spark.createDataFrame(
        [(1, rows[1][1]), (2, " ".join(mixed)), (3, None)], "doc_id long, text string"), net)
    got = {r["doc_id"]: r["mean_log_likelihood"] for r in scored.collect()}
    assert got[1] > -0.5 > got[2] + 1 and got[3] is None


def test_language_model_learns_every_word(spark):
    text = " ".join([f"word{k}" for k in range(16)] * 25)
    docs = spark.createDataFrame([(i, text) for i in range(300)], "doc_id long, text string")
    scored = score_documents(docs.limit(1), train_network(docs.repartition(2)))
    assert scored.first()["mean_log_likelihood"] > -0.5


def test_language_model_tells_words_of_a_class_apart(spark):
    own = word_hashes("one")[0] % np.uint64(CLASSES - 1)
    alike = [w for w in (f"x{k}" for k in range(3000))
             if word_hashes(w)[0] % np.uint64(CLASSES - 1) == own][:2]
    model = train_network(spark.createDataFrame(
        [(i, "one two " * 20) for i in range(10)] + [(10, alike[0])], "doc_id long, text string"))
    asked = spark.createDataFrame([(0, "one"), (1, alike[0]), (2, alike[1]), (2, alike[1])],
                                  "doc_id long, text string")
    for frequent in (1, 1 << 18):  # all words joined, all words looked up
        rows = score_documents(asked, model, frequent).collect()
        got = {r["doc_id"]: r["log_likelihood"] for r in rows}
        assert len(rows) == 4
        assert got[0] - got[1] == pytest.approx(np.log(200), abs=1e-5)
        assert got[1] - got[2] == pytest.approx(np.log(2), abs=1e-5)


def test_mixing_meets_target_shares(spark, docs):
    rows = spark.range(30_000).selectExpr(
        "id doc_id", "repeat('x', 10) text", "if(id % 10 = 0, 'small', 'large') source", "1 copy")
    got = mix_sources(rows, {"small": 1, "large": 1}, passes=2.0)
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(counts["small"] - 30_000) < 900 and abs(counts["large"] - 30_000) < 900
    zero = rows.count() - got.select("doc_id").distinct().count()
    assert abs(zero - 27_000 * np.exp(-10 / 9) - 3000 * np.exp(-10)) < 400
    again = mix_sources(rows.repartition(5), {"small": 1, "large": 1}, passes=2.0)
    assert got.exceptAll(again).count() == 0
    assert mix_sources(docs).columns == [*docs.columns, "copy"]
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixing_draws_rows_without_ids_one_by_one(spark):
    rows = spark.range(1000).selectExpr(
        "if(id < 500, null, 7L) doc_id", "concat('text ', 1000 + id) text", "'a' source")
    got = mix_sources(rows)
    for own in ("doc_id is null", "doc_id = 7"):
        assert 250 < got.where(own).select("text").distinct().count() < 380
