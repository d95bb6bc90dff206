"""Conversation repair, the word-pair model and token alignment, against plain Python on made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridemart.llm import alignment, ngram_model
from ridemart.llm import conversation_repair as repair

ODD_TEXTS = [None, "", " ", "one", "one", "é ü 日本 😀", "a\n\nb\t c", "a▁b", "<|endoftext|> </s> <0x41>", "x" * 70_000]
WORDS = ["the", "The", "river", "stone", "walks.", "under", "of", "él", "tree,", "123"]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, range(10, 0, -1), k=n))


# --- conversations ------------------------------------------------------------------------------


def cheapest_by_relaxation(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Least (price, initials) of all edits, by trying every edit until nothing gets better."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best, changed = {(0, ""): (0, "")}, True
    while changed:
        changed = False
        for (at, last), (cost, audit) in list(best.items()):
            steps = [(at, r, 5, "I") for r in follows[last] if r != "s"]
            if at < len(turns):
                role, fault = turns[at]
                steps.append((at + 1, last, 2, "D"))
                if fault in (repair.FINE, repair.TRUNCATED):
                    extra = 5 if fault == repair.TRUNCATED else 0
                    steps += [(at + 1, r, extra, "K") for r in follows[last] if r == role]
                    steps += [(at + 1, r, 1 + extra, "R") for r in follows[last] if r != "s"]
            for to, role, price, edit in steps:
                if (cost + price, audit + edit) < best.get((to, role), (math.inf, "")):
                    best[to, role], changed = (cost + price, audit + edit), True
    return min(best[len(turns), r] for r in ("", "a") if (len(turns), r) in best)


def test_cheapest_edits():
    pick = random.Random(3)
    for _ in range(3000):
        turns = tuple((pick.choice("ssuuuaaax"), pick.choice([0, 0, 0, 1, 2, 3])) for _ in range(pick.randrange(9)))
        assert repair.cheapest_edits(turns) == cheapest_by_relaxation(turns)


def test_repair_conversations(spark):
    # Made-up turns with faults.
    rows = [
        (1, 1, "assistant", "Hello."),
        (1, 0, "user", "Hi!"),
        (1, 4, "user", "And then"),
        (2, None, "user", None),
        (3, 0, "user", "Why?"),
        (3, 1, "user", "Why?"),
        (3, 1, "user", "Because."),
        (4, 0, None, "Where?"),
        (5, 7, "system", " \t\r\n"),
    ]
    said = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit(1))
    found = {r.conv_id: r for r in repair.repair_conversations(said).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [("user", "Hi!"), ("assistant", "Hello.")]
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert counts == {
        1: (2, 0, 0, 1, 0, 2, "KKD"),
        2: (0, 1, 0, 0, 0, 2, "D"),
        3: (0, 0, 1, 0, 2, 3, "KRD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        5: (0, 1, 0, 0, 0, 2, "D"),
    }
    assert repair.repair_conversations(said.limit(0)).collect() == []
    empty = spark.range(1).select(repair.repair(F.array()).alias("r")).first()[0]
    assert (empty.cost, empty.audit, empty.turns) == (0, "", [])


# --- word-pair model ----------------------------------------------------------------------------


@pytest.mark.parametrize("block, shard", [(1 << 20, 1 << 21), (50, 300)])
def test_scores(spark, block, shard):
    texts = [*ODD_TEXTS, *[prose(i) for i in range(60)], "the " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs = docs.withColumns({"block": F.lit("x"), "learn": F.lit(None)})
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = [[*re.findall("[^\x20\x09-\x0d]+", (t or "").translate(lower)), None] for t in texts]
    single, pairs = collections.Counter(), collections.Counter()
    for i, w in enumerate(words):
        if i % 5 != 1:
            single.update(w)
            pairs.update(zip([None, *w], w))
    n, v, prior = sum(single.values()), len(single), ngram_model.PRIOR
    found = ngram_model.score_texts(docs, F.col("doc_id") % 5 != 1, block, shard).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        w = words[r.doc_id]
        chance = [(single[x] + 0.5) / (n + 0.5 * (v + 1)) for x in w]
        both = [(pairs[h, x] + prior * p) / (single[h] + prior) for h, x, p in zip([None, *w], w, chance)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(single[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(sum(map(math.log10, chance)))
        assert r.score == pytest.approx(sum(map(math.log10, both)), abs=0.03 * len(w))
    assert ngram_model.score_texts(docs.limit(0), F.lit(True)).collect() == []
    assert {r.n_known for r in ngram_model.score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0}


def test_trie_and_pointers():
    draw = np.random.default_rng(4)
    for n in (0, 1, 5000, 20_000):
        numbers = np.sort(draw.integers(0, 10 ** draw.integers(1, 12), n)).astype(np.uint64)
        places = np.sort(draw.integers(0, max(1, n), n and 3000))
        assert (ngram_model.EliasFano(numbers, lambda x: x).take(places) == numbers[places].astype(np.int64)).all()
    pairs = sorted({(int(a), int(b)) for a, b in draw.integers(0, 90, (3000, 2))})
    codes = {pair: 1 + i % 255 for i, pair in enumerate(pairs)}
    trie = ngram_model.Trie(*np.array(pairs).T, np.array([codes[p] for p in pairs], np.uint8))
    asked = [(a, b) for a in range(95) for b in range(95)]
    assert trie.find(*np.array(asked).T).tolist() == [codes.get(p, 0) for p in asked]


# --- alignment ----------------------------------------------------------------------------------


def test_alignment_equals_a_plain_one(spark):
    letters = random.Random(5)
    texts = [*ODD_TEXTS, *[prose(i) for i in range(20)]]
    texts += ["".join(letters.choices("aehtrnsio  .\n()=_-1é日▁", k=150)) for _ in range(100)]
    files = alignment.read_tokenizers()
    first = Tokenizer.from_str(files.byte_level)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
    byte, tokens = alignment.byte_of_character(), {i: t for t, i in first.get_vocab().items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("doc_id", alignment.align("text", files).alias("a")).collect():
        text = texts[row.doc_id]
        if not text or "▁" in text:
            assert (row.a.first, row.a.second, row.a.first_ends, row.a.second_ends) == ([], [], [], [])
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_ends = np.cumsum([len(bytes(map(byte.get, tokens[i]))) for i in a])
        b_ends = np.cumsum([1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b])
        both = sorted(set(a_ends) & set(b_ends))
        assert (row.a.first, row.a.second) == (a, b)
        assert row.a.first_ends == [a_ends.tolist().index(x) + 1 for x in both]
        assert row.a.second_ends == [b_ends.tolist().index(x) + 1 for x in both]


def test_pair_counts(spark):
    files = alignment.read_tokenizers()
    pairs = alignment.vocabularies(files).pairs
    rare = np.flatnonzero(pairs & (2**32 - 1) == pairs[7] & (2**32 - 1))[:3].tolist()
    links = spark.createDataFrame([(rare,), (rare[:1],), ([],), (None,)], "links array<int>")
    counts, best = alignment.count_pairs(links, files)
    assert counts[rare].tolist() == [2, 1, 1][: len(rare)] and counts.sum() == 1 + len(rare)
    assert best[rare].tolist() == [True, False, False][: len(rare)]
    none = alignment.describe_alignment("text", files)
    assert spark.createDataFrame([], "text string").select(none).collect() == []
