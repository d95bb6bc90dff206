"""Alignment of two tokenizers' tokens of the same text.

Both cut the bytes of a text (with a space in front) into tokens.  Where tokens of both end at the
same byte, the text is cut into groups, and the two tokens that end there are linked.  Counted over
a corpus, links show which token of one vocabulary stands for which of the other.

The tokens of many texts are merged in lockstep.  One state vector holds a pointer into the first and
one into the second tokenizer's tokens for each lane, which is a text or a stretch of a long one.
Each step moves the pointers of all lanes whose token ends first, and records links where both end
together; lanes that are done leave the vector.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.words import slices, utf8
from ridemart.session import work_root
from ridemart.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# How byte-level vocabularies split texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of a text that one lane goes through.
LANE_BYTES = 512


@dataclass(frozen=True)
class Tokenizers:
    """Contents of a byte-level vocabulary file (JSON) and of a piece model with byte fallback."""

    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> Tokenizers:
    """Read both files; by default BYTE_FILE and PIECE_FILE in the folder TOKENIZER_DIR."""
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), encoding="utf-8") as f:
        first = f.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return Tokenizers(first, f.read())


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, characters from 256 on for the other bytes.
    """
    plain = [b for first, last in ("!~", "¡¬", "®ÿ") for b in range(ord(first), ord(last) + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and the pairs of tokens that can be linked."""

    def __init__(self, tokenizers: Tokenizers):
        model = json.loads(tokenizers.byte_level)["model"]
        byte = byte_of_character()
        special = {t["content"] for t in json.loads(tokenizers.byte_level)["added_tokens"]}
        ranks = {bytes(map(byte.get, token)): i for token, i in model["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = p = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        pieces = [p.id_to_piece(i) for i in range(p.vocab_size())]
        self.second_bytes = [
            bytes([int(x[3:5], 16)]) if p.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(pieces)
        ]
        self.first_size = np.array([len(x) for x in self.first_bytes])
        self.second_size = np.array([len(x) for x in self.second_bytes])
        self.pairs = self.possible_pairs()

    def possible_pairs(self) -> np.ndarray:
        """Pairs whose tokens can end together (one is the other's end), as first << 32 | second.

        Their number is bounded by the lengths of all tokens, so it doesn't grow with a corpus.
        """
        first, second = {}, {}
        for ids, tokens in ((first, self.first_bytes), (second, self.second_bytes)):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        found = set()
        for a, token in enumerate(self.first_bytes):
            found.update(a << 32 | b for k in range(len(token)) for b in second.get(token[k:], []))
        for b, token in enumerate(self.second_bytes):
            found.update(a << 32 | b for k in range(len(token)) for a in first.get(token[k:], []))
        return np.array(sorted(found), np.int64)

    @functools.cached_property
    def names(self) -> list[str]:
        """Decimal ids with what follows them in a list of groups: nothing, a comma, a bar, a semicolon."""
        return [f"{i}{mark}" for i in range(max(len(self.first_bytes), len(self.second_bytes))) for mark in ("", *",|;")]


@functools.lru_cache(maxsize=2)
def vocabularies(tokenizers: Tokenizers) -> Vocabularies:
    return Vocabularies(tokenizers)


def lockstep_links(first_ends: np.ndarray, second_ends: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens that end together, given where tokens and texts end (ascending)."""
    total = int(text_ends[-1]) if len(text_ends) else 0
    bounds = np.union1d(text_ends, np.arange(0, total + 1, LANE_BYTES))
    a, b = (np.searchsorted(ends, bounds, "right") for ends in (first_ends, second_ends))
    state = np.stack([a[:-1], a[1:], b[:-1], b[1:]])
    links = [np.zeros((2, 0), np.int64)]
    while state.size:
        unfinished = (state[0] < state[1]) & (state[2] < state[3])
        if not unfinished.all():
            state = state[:, unfinished]
            continue
        end_a, end_b = first_ends[state[0]], second_ends[state[2]]
        links.append(state[::2, end_a == end_b])
        state[0] += end_a <= end_b
        state[2] += end_b <= end_a
    return tuple(np.sort(np.concatenate(links, 1), axis=1))


@dataclass
class Aligned:
    """Tokens of some texts end to end, and which of them are linked.

    ``first_start`` and ``second_start`` tell where each text's tokens start (one more than texts);
    ``links`` has the indexes of linked tokens.
    """

    first: np.ndarray
    first_start: np.ndarray
    second: np.ndarray
    second_start: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


def _joined(ids: list[list[int]], keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kept = [x if good else [] for x, good in zip(ids, keep)]
    start = np.append(0, np.cumsum([len(x) for x in kept])).astype(np.int64)
    return np.fromiter((i for x in kept for i in x), np.int64, start[-1]), start


def align_texts(texts: list[str], known: Vocabularies) -> Aligned:
    """Encode and align texts.  Texts that are empty, or that a tokenizer changes, have no tokens."""
    first = [known.first.encode_ordinary(" " + text) if text else [] for text in texts]
    second = known.second.encode(texts, num_threads=1)
    spaced = [(" " + text).encode() if text else b"" for text in texts]
    keep = np.array(
        [
            b"".join(map(known.first_bytes.__getitem__, a)) == whole == b"".join(map(known.second_bytes.__getitem__, b))
            for a, b, whole in zip(first, second, spaced)
        ],
        bool,
    )
    (a, a_start), (b, b_start) = _joined(first, keep), _joined(second, keep)
    text_ends = np.cumsum([len(x) if good else 0 for x, good in zip(spaced, keep)])
    links = lockstep_links(np.cumsum(known.first_size[a]), np.cumsum(known.second_size[b]), text_ends)
    return Aligned(a, a_start, b, b_start, links)


def _groups(aligned: Aligned, known: Vocabularies) -> Iterator[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, a bar, the second's."""
    a_cut, b_cut = aligned.links
    names = np.empty(len(aligned.first) + len(aligned.second), np.int64)
    before = np.append(0, b_cut + 1)  # the second's tokens in earlier groups
    place = np.arange(len(aligned.first)) + before[np.searchsorted(a_cut, np.arange(len(aligned.first)))]
    names[place] = aligned.first * 4 + 1
    names[place[a_cut]] += 1
    through = a_cut + 1  # the first's tokens up to a group's end
    place = np.arange(len(aligned.second)) + through[np.searchsorted(b_cut, np.arange(len(aligned.second)))]
    names[place] = aligned.second * 4 + 1
    names[place[b_cut]] += 2
    ends = aligned.first_start + aligned.second_start
    last = ends[1:][np.diff(ends) > 0] - 1
    names[last] -= 3
    for start, end in zip(ends[:-1], ends[1:]):
        yield "".join(map(known.names.__getitem__, names[start:end].tolist()))


def _each_slice(texts: pa.Array, known: Vocabularies) -> Iterator[Aligned]:
    for i, _, offsets in slices(*utf8(texts)):
        yield align_texts([t or "" for t in texts.slice(i, len(offsets) - 1).to_pylist()], known)


def align(text: Column | str, tokenizers: Tokenizers) -> Column:
    """Both tokenizers' ids of a text, and where groups end, counted in tokens of either.

    Texts that are null or empty, or that one of the tokenizers doesn't give back byte by byte, have no
    tokens.
    """
    fields = ["first", "second", "first_ends", "second_ends"]

    def aligned(texts: pa.Array) -> pa.Array:
        columns = [[] for _ in fields]
        for x in _each_slice(texts, vocabularies(tokenizers)):
            cuts = np.searchsorted(x.links[0], x.first_start)
            values = (x.first, x.first_start), (x.second, x.second_start)
            values += tuple(
                (link + 1 - np.repeat(start[:-1], np.diff(cuts)), cuts)
                for link, start in zip(x.links, (x.first_start, x.second_start))
            )
            for column, (ids, start) in zip(columns, values):
                column.append(pa.ListArray.from_arrays(start.astype(np.int32), pa.array(ids.astype(np.int32))))
        empty = pa.array([], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([pa.concat_arrays(c) if c else empty for c in columns], fields)

    return F.arrow_udf(aligned, ", ".join(f"{name} array<int>" for name in fields))(text)


def describe_alignment(text: Column | str, tokenizers: Tokenizers) -> Column:
    """Counts and a digest of a text's alignment, and its links as places in the list of possible pairs.

    Returns a struct of n_a, n_b, n_groups, groups_sha256 (of the text that ``_groups`` gives; empty
    without tokens) and links.
    """

    def described(texts: pa.Array) -> pa.Array:
        known = vocabularies(tokenizers)
        counts, digests, links = [np.zeros((3, 0), np.int64)], [], [pa.array([], pa.list_(pa.int32()))]
        for x in _each_slice(texts, known):
            cuts = np.searchsorted(x.links[0], x.first_start)
            counts.append(np.diff(np.stack([x.first_start, x.second_start, cuts]), axis=1))
            digests += [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in _groups(x, known)]
            pairs = np.searchsorted(known.pairs, x.first[x.links[0]] << 32 | x.second[x.links[1]])
            links.append(pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(pairs.astype(np.int32))))
        a, b, groups = (pa.array(c) for c in np.concatenate(counts, 1))
        columns = [a, b, groups, pa.array(digests, pa.string()), pa.concat_arrays(links)]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return F.arrow_udf(described, "n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>")(text)


def count_pairs(links: DataFrame, tokenizers: Tokenizers) -> tuple[np.ndarray, np.ndarray]:
    """How many links of a corpus hold each possible pair, and whether no pair of its second token has more.

    ``links`` has a column ``links`` from ``describe_alignment``.  The counts are sent to the driver: they
    are at most as many as there are possible pairs, whatever the size of the corpus.
    """
    pairs = vocabularies(tokenizers).pairs
    counted = links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("links")).toArrow()
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["pair"].to_numpy()] = counted["links"].to_numpy()
    second = pairs & (2**32 - 1)
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return counts, counts == highest[second]


def alignment_job(
    spark: SparkSession, data_dir: str, byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """Alignment of every document, and how usual its links are in the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that no other first token has more often
    with the same second one), count_sum (the corpus's counts of all its links) and groups_sha256.
    """
    tokenizers = read_tokenizers(byte_level, pieces)
    path = f"{work_root(spark)}/alignment/{uuid.uuid4().hex}"
    documents = read_table(spark, data_dir, "documents")
    aligned = documents.select("doc_id", describe_alignment("text", tokenizers).alias("a")).select("doc_id", "a.*")
    aligned.write.parquet(path)  # both the counts and the rows below need all links
    aligned = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(count_pairs(aligned, tokenizers))

    def summed(links: pa.Array) -> pa.Array:
        counts, best = shared.value
        pair, ends = links.values.to_numpy(), links.offsets.to_numpy()
        totals = [np.append(0, np.cumsum(x[pair]))[ends].astype(np.int64) for x in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(np.diff(x)) for x in totals], ["n_best", "count_sum"])

    sums = F.arrow_udf(summed, "n_best long, count_sum long")("links")
    placed = aligned.withColumn("n_links", F.size("links").cast("long")).withColumn("s", sums)
    return placed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "s.n_best", "s.count_sum", "groups_sha256")
