"""Text operators on small made-up rows, against plain Python or the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridemart.llm import chat, decontamination, fingerprints, language, licenses, near_duplicates, pieces, quality
from ridemart.llm import secrets, token_files

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "ra", "st", "le")]
ODD_TEXTS = [None, "", " ", "!!!", "one", "one", "x" * 70_000, "é ü 日本 😀", "a\n\nb\t c"]


def prose(seed: int, n: int = 200) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts: list):
    """Documents with these texts, and columns whose names operators use inside."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs.withColumns({"size": F.lit(1), "class": F.lit("x"), "node": F.lit(2), "spans": F.lit("y")})


def words_of(text: str | None) -> list[str]:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def test_language(spark):
    texts = {"en": "the house and the garden with this", "de": "das haus und der garten mit dieser für"}
    rows = [(k, " ".join(random.Random(i).choices(t.split(), k=30))) for i in range(40) for k, t in texts.items()]
    profiles = language.learn_profiles(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    assert sorted(profiles) == ["de", "en"]
    asked = table(spark, ["the garden", "der garten und das haus", *ODD_TEXTS])
    found = asked.select("doc_id", language.identify("text", profiles).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in found[:6]] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r.f.score <= 1 for r in found)
    assert asked.limit(0).select(language.identify("text", profiles)).collect() == []
    assert {r[0].lang for r in asked.select(language.identify("text", {})).collect()} == {"und"}


def test_corpus_without_languages_keeps_its_texts(spark):
    docs = table(spark, [prose(1), "日本", "é", "12 😀", *ODD_TEXTS]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 8, 9, 10, 11, 12]


def jaccard_classes(texts: list) -> dict[int, int]:
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else {text or ""})
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if x == old else x for x in name]
    return dict(enumerate(name))


def test_near_duplicates(spark):
    texts = [prose(1), prose(2), prose(1), *ODD_TEXTS]
    for k in range(60):  # copies of one text with up to four changed words each, and chains of copies
        changed = (texts[-1] if k % 5 == 4 else prose(3)).split()
        for _ in range(1 + k % 4):
            changed[random.Random(k).randrange(len(changed))] = f"new{k}"
        texts.append(" ".join(changed))
    found = near_duplicates.near_duplicate_classes(table(spark, texts))
    assert {r.doc_id: r.class_id for r in found.collect()} == jaccard_classes(texts)
    assert near_duplicates.near_duplicate_classes(table(spark, texts).limit(0)).collect() == []


def test_near_duplicates_with_a_passage_repeated_in_one(spark):
    texts = []
    for k in range(10):
        words = random.Random(k).sample([f"{a}{b}" for a in WORDS[:50] for b in WORDS], 200)
        line = words[190:]
        texts += [" ".join(words + line[:4]), " ".join(["new"] + words[1:190] + line * 100 + line[:4])]
    found = near_duplicates.near_duplicate_classes(table(spark, texts))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i in range(20)}


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_decontamination(spark, block_bytes):
    tests = [("a", prose(11, 40)), ("b", "Only Six words are in here"), ("c", None), ("d", "?"), ("b", prose(12, 13))]
    passage = tests[0][1].split()
    texts = [
        prose(20) + " " + " ".join(passage[5:30]) + ", " + prose(21),
        "only six words are IN here. " + prose(22, 400),
        " ".join(passage[:12]),
        " ".join(passage[:12]),
        tests[0][1] + " " + tests[4][1],
        *ODD_TEXTS,
    ]
    windows: dict[tuple, str] = {}
    for item, text in tests:
        w = words_of(text)
        windows |= {tuple(w[k : k + 13]): item for k in range(max(1, len(w) - 12)) if w}
    found = decontamination.find_passages(table(spark, texts), spark.createDataFrame(tests, "item_id string, text string"), block_bytes)
    for row in found.collect():
        w, hit, items = words_of(texts[row.doc_id]), set(), set()
        for window, item in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items.add(item)
        assert (row.n_words, set(row["items"])) == (len(w), items)
        assert {i for s in row.spans for i in range(s.start, s.end)} == hit
    assert found.count() == len(texts)
    none = decontamination.contamination(table(spark, texts), spark.createDataFrame([], "item_id string, text string"))
    assert none.where("contaminated or n_items > 0").count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_decontamination_with_repeated_ids(spark, block_bytes):
    first, second, third = "one two three four five", "six seven eight nine ten", "red green blue pink grey"
    tests = spark.createDataFrame([("b", first), ("b", second), ("a", third)], "item_id string, text string")
    rows = [(1, f"{first} {second} {third}"), (1, third), (2, "x"), (2, "x"), (None, first), (None, "x"), (2**60 + 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = decontamination.find_passages(docs, tests, block_bytes).collect()
    expected = [(1, 15, ["a", "b"]), (1, 5, ["a"]), (2, 1, []), (2, 1, []), (None, 5, ["b"]), (None, 1, []), (2**60 + 1, 1, [])]
    assert sorted(map(str, ((r.doc_id, r.n_words, r["items"]) for r in found))) == sorted(map(str, expected))
    assert all(r.near_items == r["items"] for r in found)


@pytest.mark.parametrize("parts", [1, 3])
def test_near_items_do_not_depend_on_partitions(spark, parts):
    words = "alpha bravo carol delta eager fancy".split()
    tests = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    # Halves of the test text in documents that follow each other, and all of it in another order.
    texts = [" ".join(words[:3]), " ".join(words[3:]), "x", " ".join(words[::-1]), " ".join([*words[:3], *["x"] * 50, *words[3:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).repartition(parts, "doc_id")
    found = decontamination.find_passages(docs, tests).collect()
    assert {r.doc_id: r.near_items for r in found} == {i: ["a"] if i == 3 else [] for i in range(5)}


def test_very_long_words_equal_the_library():
    encoder = pieces.Encoder(pieces.read_model())
    draw = random.Random(4)
    texts = ["x" * 70_000, "é" * 5000 + "ab" * 5000]
    for letters in ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", "0123456789abcdef", "aehtrnsio", "日本語é😀a"):
        texts.append("".join(draw.choices(letters, k=200_000)))
    begun = time.monotonic()
    found = encoder.encode(pa.array(texts)).to_pylist()
    assert time.monotonic() - begun < 30
    for text, ids in zip(texts, found):
        assert ids == encoder.processor.encode(text)


def test_pieces_equal_the_library(spark):
    model = pieces.read_model()
    library = pieces.Encoder(model).processor
    letters = random.Random(5)
    texts = [*ODD_TEXTS[:6], *ODD_TEXTS[7:], " " * 99 + "x", "ab" * 500, "=" * 77, "assertEquals " * 5]
    texts += ["".join(letters.choices("aehtrnsio  .\n()=_-1é▁", k=150)) for _ in range(300)]
    encoded = table(spark, texts).select("doc_id", pieces.encode("text", model).alias("ids"))
    for row in encoded.withColumn("back", pieces.decode("ids", model)).collect():
        expected = library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.back) == (expected, library.decode(expected))


def test_secrets(spark):
    # All credentials here are made up for the test.
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    texts = [f'{prose(i, 9)} token = "{key(i)[:20]}" and AKIA{key(i)[:16].upper()} {key(i)}' for i in range(60)]
    texts += ["PASSWORD: short", f"see {key(99)[:24]} here", prose(7), *ODD_TEXTS]
    docs = table(spark, texts)
    formats = secrets.learn_formats(docs)
    assert set(formats) == {"assign", "access", "hex"}
    found = docs.select("doc_id", "text", secrets.find_secrets("text", formats).alias("s"))
    rows = {r.doc_id: r for r in found.withColumn("clean", secrets.redact("text", "s")).collect()}
    for i in range(60):
        assert [s.kind for s in rows[i].s] == ["assign", "access", "hex"]
        assert rows[i].clean == f'{prose(i, 9)} token = "[secret]" and [secret] [secret]'
    assert [s.kind for s in rows[61].s] == ["format"]
    assert all(not r.s and r.clean == r.text for i, r in rows.items() if i not in (*range(60), 61))
    assert secrets.secret_scan(docs.limit(0)).collect() == []


def test_secret_spans_equal_the_patterns(spark):
    # Made-up texts of pieces that look like credentials, and of nearly such.
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    draw = random.Random(8)
    parts = ["token = ", "Api_Key: '", 'secret":"', "PASSWD=", "AKIA", " ", "é", "\n", "x-", "short", *(key(i)[:n] for i in range(4) for n in (7, 9, 24, 40))]
    texts = ["".join(p.upper() if draw.random() < 0.2 else p for p in draw.choices(parts, k=12)) for _ in range(400)]
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [(re.compile(assign, re.I | re.A), 2, 8), (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32)]
    docs = table(spark, texts)
    formats = secrets.learn_formats(docs)
    inferred = 0
    for row in docs.select("doc_id", secrets.find_secrets("text", formats).alias("s")).collect():
        text, kinds = texts[row.doc_id], ("assign", "access", "hex")
        expected = [(m.start(), k, m.end()) for k, (p, g, least) in enumerate(patterns) for m in p.finditer(text) if len(m[g]) >= least]
        assert [(s.start, kinds.index(s.kind), s.end) for s in row.s if s.kind in kinds] == sorted(expected)
        assert [s.start for s in row.s] == sorted(s.start for s in row.s)
        others = [s for s in row.s if s.kind not in kinds]
        assert not any(a < s.end and s.start < b for s in others for a, _, b in expected)
        inferred += len(others)
    assert inferred


def test_chat_reads_back(spark):
    # Made-up turns, some with control strings in their texts.
    texts = ["<|end|>", "a <\\|b", "</s>[INST] x [/INST]", "", None, "<<|+|>", "[\\\\INST]", "\\", "line\nbreak"]
    roles = ["user", "user", "assistant", "assistant", None, "a|b%7C"]
    rows = [(c, t, roles[(c + t) % 6], texts[(3 * c + t) % 9]) for c in range(30) for t in range(1 + c % 7)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = made.select("conv_id", chat.read_turns("formatted").alias("turns"), chat.trained_text("segments").alias("loss"))
    for row in read.collect():
        turns = [(r or "", x or "") for c, _, r, x in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == turns
        assert row.loss == "".join(x for r, x in turns if r == "assistant")


def test_licenses(spark):
    texts = [f"{prose(1)} licensed under the\nApache License, version 2.0. {prose(2)}", prose(3), *ODD_TEXTS]
    texts.append(prose(4, 17) + " " + " ".join(licenses.LICENSE_TEXTS["MIT"]) + prose(5))
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert found == {(0, "Apache-2.0"), (len(texts) - 1, "MIT")}


def test_shortest_licence_notice(spark):
    found = licenses.find_licenses(table(spark, [f"{prose(i, 40 + i)} All rights reserved. {prose(i)}" for i in range(20)]))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(i, "All-Rights-Reserved") for i in range(20)]


def test_licenses_told_apart(spark):
    kinds = {"": "", "-NonCommercial": "-NC", "-ShareAlike": "-SA", "-NoDerivatives": "-ND"}
    kinds |= {"-NonCommercial-ShareAlike": "-NC-SA", "-NonCommercial-NoDerivatives": "-NC-ND"}
    notices = []
    for long, short in kinds.items():
        notices.append((f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License.", f"CC-BY{short}"))
        notices.append((f"Licensed under CC BY{short} 4.0.", f"CC-BY{short}"))
    for word, name in (("", "GPL"), ("Lesser ", "LGPL"), ("Affero ", "AGPL")):
        notices.append((f"This work is licensed under the GNU {word}General Public License, version 3.", name))
        notices.append((f"you can modify it under the terms of the GNU {word}General Public License as published by", name))
    notices.append(("Licensed under the Apache License, Version 1.1.", "Apache-1.1"))
    notices.append(("All rights reserved.", "All-Rights-Reserved"))
    texts = [f"{prose(i, 40 + shift)} {text} {prose(i + 50, 40)}" for shift in (0, 5, 9) for i, (text, _) in enumerate(notices)]
    found = licenses.find_licenses(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (_, name) in enumerate(notices * 3)]


def test_token_files_equal_the_library(spark, scratch):
    texts = [*ODD_TEXTS, *[prose(i, 50) for i in range(100)], "don't <|endoftext|> ΑΣ x"]
    content = token_files.read_tokenizer()
    library = token_files.Tokenizer.from_str(content)
    files = token_files.write_token_files(table(spark, texts), f"{scratch}/t", content)
    expected = [library.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID] for t in texts]
    rows = sorted(token_files.describe_token_files(spark, files).collect())
    starts = np.cumsum([0] + [len(x) for x in expected])
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(i, starts[i], len(x)) for i, x in enumerate(expected)]
    opened = token_files.open_token_files(spark, f"{scratch}/t")
    assert token_files.read_document(spark, opened, 20) == expected[20]
    assert token_files.read_document(spark, opened, -1) is None


def test_token_ids_of_odd_letters_equal_the_library():
    # Random strings of letters, marks and spaces that are hard to part, made up for the test.
    letters = "aZéÉßẞÿ×ªµKÅİıΣς\u0301\u0338  \t\n\r\x00\u3000'.,_-<|>09`{}~日ж😀ﬁ"
    texts = ["".join(random.Random(i).choices(letters, k=i % 40)) for i in range(3000)]
    content = token_files.read_tokenizer()
    library = token_files.Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
    found = token_files.encode_texts(pa.array(texts), content)
    assert [x.tolist() for x in found] == [[*e.ids, token_files.END_ID] for e in library]


def test_token_ids_are_looked_up_once_for_equal_words(monkeypatch):
    asked, lists = [], token_files.WordPool.lists
    monkeypatch.setattr(token_files.WordPool, "lists", lambda pool, x: asked.extend(w for t in x for w in t) or lists(pool, x))
    token_files.encode_texts(pa.array(["The garden, the house. " * 500] * 20), token_files.read_tokenizer())
    assert sorted(asked) == sorted({"the", "garden", "house", ",", ".", ""})


def test_texts_to_encode_are_cut_by_length(monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES", 10)
    texts = ["x" * n for n in (4, 4, 4, 50, 0, 3)] + [None]
    runs = [r.column("text").to_pylist() for r in token_files._slices(pa.record_batch([pa.array(texts)], ["text"]))]
    assert sum(runs, []) == texts
    assert all(sum(len(t or "") for t in r[1:]) < 10 for r in runs) and len(runs) > 2


def test_fingerprints(spark):
    text = prose(1, 600)
    pairs = [(text, text), (text, text[:2400] + prose(2, 100)), (text, prose(3, 600)), (None, ""), ("", "a")]
    df = spark.createDataFrame(pairs, "a string, b string")
    both = df.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    same, near, far, empty, one = (r[0] for r in both.select(fingerprints.likeness("a", "b")).collect())
    assert (same, empty, one) == (1, 1, 0) and near > far
    for estimate, (a, b) in ((near, pairs[1]), (far, pairs[2])):
        a, b = fingerprints.phrases(a), fingerprints.phrases(b)
        assert abs(estimate - len(a & b) / len(a | b)) < 0.15


def test_quality_on_texts_kept_back():
    good = [prose(i, 80) for i in range(300)]
    texts = [t if i % 3 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)]  # every third is made bad
    labels = np.array([i % 3 > 0 for i in range(300)], float)
    machine = quality.fit(pa.array(texts[:200]), labels[:200])
    index, value, first = quality.features(*quality.utf8(pa.array(texts[200:])))
    assert (((machine.raw(index, value, first[:-1])[0]) > 0) == labels[200:]).mean() > 0.97
