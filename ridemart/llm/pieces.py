"""SentencePiece encoding by vectorised merge rounds, and decoding.

Texts are cut where no piece of the model can cross: before a space mark and around line breaks.
Each distinct word is encoded once.  All words that are new are laid end to end in one array of
symbols.  In each round, every word finds the best-scored pair of neighbours it has, merges all
its occurrences from the left at once, and the array closes up; words without a pair that forms a
piece are finished.  The result equals that of the sentencepiece library.
"""

from __future__ import annotations

import functools
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.pool import WordPool, for_a_task
from ridemart.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Words of more characters are also cut between characters that no piece has side by side.
LONG_WORD = 100
# Words of more characters are merged pair by pair, as they would take a round for most of their pairs.
ENDLESS_WORD = 1000
_NONE = np.iinfo(np.int64).max


def read_model(path: str | None = None) -> bytes:
    """A byte-pair model with byte fallback; by default MODEL_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class Encoder:
    """Encodes texts with one model and remembers the words it has seen."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.vocab_size()
        whole = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
        pieces = {p.id_to_piece(i): i for i in whole}
        self.size, self.bytes = size, np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        score = np.array([p.get_score(i) for i in range(size)])
        # Pieces in order of merging: the best score has rank 0, equal scores share a rank.
        self.rank = np.append(np.unique(-score, return_inverse=True)[1], _NONE)
        self.symbol = np.arange(0x110000) + size
        pairs, single = {}, set()
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
            for k in range(1, len(piece)):
                left, right = pieces.get(piece[:k]), pieces.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
                single.update(x for x in (left, right) if x is not None and self.rank[i] <= self.rank[x])
        self.neighbours = np.unique([ord(a) << 21 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])])
        self.pair = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pair.tolist()], np.int64)
        # A piece that grows into one with as good a score must be merged one occurrence at a time.
        self.one_by_one = np.isin(np.arange(size), list(single))
        line = "" if any("\n" in x for x in pieces) else "\n"
        self.word = re.compile(f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + (f"|{line}+" if line else ""))
        self.run = max((len(x) for x in pieces if not x.strip(SPACE)), default=1)
        self.pool = WordPool(self.merge)

    def joined(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece that each symbol forms with the next one of its word, or -1."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        usable = np.flatnonzero((owner[at] == owner[after]) & (after > at) & (left < self.size) & (right < self.size))
        pair = left[usable] * self.size + right[usable]
        place = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        out = np.full(len(at), -1)
        out[usable] = np.where(self.pair[place] == pair, self.merged[place], -1)
        return out

    def merge_in_order(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols of one word after all merges, best pair first, found with a heap of pairs."""
        size, rank = self.size, self.rank.tolist()
        pieces = dict(zip(self.pair.tolist(), self.merged.tolist()))
        target = self.joined(symbols, np.zeros(len(symbols), np.int64), np.arange(len(symbols))).tolist()
        heap = [(rank[piece], i, piece) for i, piece in enumerate(target) if piece >= 0]
        heapq.heapify(heap)
        symbol, end = symbols.tolist(), len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        while heap:
            _, i, piece = heapq.heappop(heap)
            j = after[i]
            if target[i] != piece or j == end:  # one of the two has been merged with another since
                continue
            symbol[i], symbol[j], target[j] = piece, -1, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0:
                    usable = b < end and symbol[a] < size and symbol[b] < size
                    target[a] = pieces.get(symbol[a] * size + symbol[b], -1) if usable else -1
                    if target[a] >= 0:
                        heapq.heappush(heap, (rank[target[a]], a, target[a]))
        return np.array([x for x in symbol if x >= 0], np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given words end to end, and how many belong to each word."""
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        sizes = np.array([len(w) for w in words])
        if sizes.max() > ENDLESS_WORD:
            spread = np.split(symbols, np.cumsum(sizes)[:-1])
            spread = [self.merge_in_order(x) if len(x) > ENDLESS_WORD else x for x in spread]
            symbols, sizes = np.concatenate(spread), np.array([len(x) for x in spread])
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owners = [], []
        target = self.joined(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            rank = self.rank[target]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = best == _NONE
            if over.any():
                done_symbols.append(symbols[over])
                done_owners.append(owner[over])
            chosen = np.flatnonzero((rank == best) & ~over)
            piece = target[chosen]
            # Of occurrences that overlap, every other one counts; some pieces take only the first.
            apart = np.append(True, np.diff(chosen) > 1)[: len(chosen)]
            start = np.maximum.accumulate(np.where(apart, np.arange(len(chosen)), 0))
            keep = (np.arange(len(chosen)) - start) % 2 == 0
            leading = np.append(True, np.diff(owner[chosen]) > 0)[: len(chosen)]
            lead = np.maximum.accumulate(np.where(leading, np.arange(len(chosen)), 0))
            keep &= leading | ~self.one_by_one[piece[lead]]
            chosen = chosen[keep]
            symbols[chosen] = piece[keep]
            left = ~over
            left[chosen + 1] = False
            symbols, owner, target = symbols[left], owner[left], target[left]
            changed = np.cumsum(left)[chosen] - 1
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            target[changed] = self.joined(symbols, owner, changed)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        symbols, owner = symbols[order], owner[order]
        foreign = np.flatnonzero(symbols >= self.size)
        if len(foreign):
            parts = [chr(c).encode() for c in (symbols[foreign] - self.size).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[foreign] = [len(x) for x in parts]
            symbols, owner = np.repeat(symbols, times), np.repeat(owner, times)
            symbols[symbols >= self.size] = self.bytes[np.frombuffer(b"".join(parts), np.uint8)]
        return symbols, np.bincount(owner, minlength=len(words))

    def parts(self, word: str) -> list[str]:
        """A long word cut where no piece can cross, which leaves its ids as they are."""
        letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
        cuts = np.flatnonzero(~np.isin(letters[:-1] << 21 | letters[1:], self.neighbours)) + 1
        ends = [0, *cuts.tolist(), len(word)]
        return [word[a:b] for a, b in zip(ends, ends[1:])]

    def words(self, text: str) -> list[str]:
        words = self.whole_words(text)
        if not words or len(max(words, key=len)) <= LONG_WORD:
            return words
        return [part for word in words for part in (self.parts(word) if len(word) > LONG_WORD else [word])]

    def whole_words(self, text: str) -> list[str]:
        text = self.processor.normalize(text)
        long_run = SPACE * (4 * self.run)
        if long_run not in text:
            return self.word.findall(text)
        # A long run of spaces becomes whole longest pieces from the left; the rest joins the next word.
        out = []
        for word in self.word.findall(text):
            spaces = len(word) - len(word.lstrip(SPACE))
            whole = max(0, spaces // self.run - 2)
            out += [SPACE * self.run] * whole + [word[whole * self.run :]]
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        return self.pool.lists([self.words(t.as_py() or "") for t in texts])


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


@functools.lru_cache(maxsize=2)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _in_parts(function, values: pa.Array, size: int = 256) -> pa.Array:
    """Apply a function to a few values at a time, which bounds what a task holds."""
    parts = [function(values.slice(i, size)) for i in range(0, max(1, len(values)), size)]
    return pa.concat_arrays(parts)


def encode(text: Column | str, model: bytes) -> Column:
    """Piece ids of a text column as array<int>, without begin or end ids; a null text is empty."""
    encoded = for_a_task(lambda texts: _in_parts(_encoder(model).encode, texts), _encoder.cache_clear)
    return F.arrow_udf(encoded, "array<int>")(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """Texts of a column of piece ids; null ids give an empty text."""

    def texts(values: pa.Array) -> pa.Array:
        ids, ends = values.values.to_numpy(), values.offsets.to_numpy()
        decode_one = _decoder(model).decode
        return pa.array([decode_one(ids[a:b].tolist()) if b > a else "" for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return F.arrow_udf(for_a_task(lambda values: _in_parts(texts, values)), "string")(ids)


def pieces_job(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    content = read_model(model)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode("text", content).alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids", content).cast("binary"), 256).alias("decoded_sha256"),
    )
