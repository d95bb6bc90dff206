"""Scores of texts by a word-pair model that is learnt from the corpus itself.

The model is a trie of word pairs: contexts, Elias-Fano coded pointers to each context's successors,
the successors, and their quantised smoothed probabilities.  It grows with the corpus, so it is
never held in one place:

1. Texts are kept as blocks: word numbers, with the block's distinct words beside them.
2. Each block asks for its distinct words, which are dealt to shards by their hash.  A shard counts
   them over all blocks, numbers them, and answers every block.
3. Each block asks for its distinct word pairs, with how often it has them itself.  A shard adds these
   counts up, writes its part of the trie into a memory-mapped file, and answers by searching it.
4. Each block adds up the scores of its texts.

A block asks for a word or pair once, however often it has it.  A context whose successors make up
more than one shard's share of the corpus is split over as many shards as it fills, so a very common
word burdens no single task.

The probability of a word w after h is (c(hw) + PRIOR * p(w)) / (c(h) + PRIOR), where c counts in the texts
learnt from and p(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1)) for N tokens and V distinct ones.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.graphs import cut
from ridemart.llm.words import hash_words, mix, slices, utf8
from ridemart.session import work_root
from ridemart.sources.tables import read_table

# How many tokens' worth of trust the single-word probabilities have against a context's own counts.
PRIOR = 500.0
# Tokens of a block, and tokens of the corpus for each shard.
BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 21
# Probabilities are kept in steps of 1 / QUANTA of a power of ten; code 0 means none.
QUANTA = 22.0
END = np.uint64(0)
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

BLOCKS = "block long, tokens long, doc_ids binary, ends binary, sequence binary, words binary, counts binary"
WORDS_ASKED = "block long, shard long, words binary, counts binary"
WORDS_ANSWERED = "block long, shard long, numbers binary, counts binary, tokens long, known long"
PAIRS_ASKED = "block long, shard long, contexts binary, totals binary, sizes binary, successors binary, counts binary"
PAIRS_ANSWERED = "block long, shard long, codes binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """An array's bytes, all first ones, then all second ones and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 1)


def _values(value: pa.Scalar, kind: type) -> np.ndarray:
    """The array that ``_packed`` was given."""
    planes = np.frombuffer(zstandard.decompress(value.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows as an Arrow table; numpy arrays become packed binary values."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    arrays = [
        pa.array([_packed(x) if isinstance(x, np.ndarray) else x for x in column], kinds[kind])
        for column, (_, kind) in zip(columns, fields)
    ]
    return pa.table(arrays, names=[name for name, _ in fields])


class EliasFano:
    """An ascending list of numbers in little space: low bytes as they are, the rest in unary."""

    STEP = 4096

    def __init__(self, numbers: np.ndarray, store):
        """``store`` puts an array away and gives back a view of it."""
        n, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        self.low_bytes = max(0, (top // max(1, n)).bit_length() + 7) // 8
        low = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(n, 8)[:, : self.low_bytes]
        at = (numbers >> np.uint64(8 * self.low_bytes)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        bits[at] = 1
        self.low, self.high, self.starts = store(low), store(np.packbits(bits)), at[:: self.STEP]
        self.size = n

    def _stretch(self, k: int) -> np.ndarray:
        """The numbers from place k * STEP on, STEP of them at most."""
        first, last = k * self.STEP, min(self.size, (k + 1) * self.STEP)
        start = int(self.starts[k])
        stop = int(self.starts[k + 1]) if k + 1 < len(self.starts) else len(self.high) * 8
        bits = np.unpackbits(self.high[start // 8 : (stop + 7) // 8])[start % 8 :]
        high = np.flatnonzero(bits)[: last - first] + start - np.arange(first, last)
        low = np.zeros((last - first, 8), np.uint8)
        low[:, : self.low_bytes] = self.low[first:last]
        return (high.astype(np.uint64) << np.uint64(8 * self.low_bytes)) + low.view("<u8")[:, 0]

    def take(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the given places, which are in ascending order."""
        out = np.zeros(len(places), np.int64)
        bounds = np.searchsorted(places, np.arange(len(self.starts) + 1) * self.STEP)
        for k in np.flatnonzero(np.diff(bounds)):
            some = slice(bounds[k], bounds[k + 1])
            out[some] = self._stretch(k)[places[some] - k * self.STEP]
        return out


class Trie:
    """Successors of contexts with the codes of their probabilities, in a memory-mapped file."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        """Rows in ascending order of context and successor."""
        self.file = tempfile.TemporaryFile()
        first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[: len(contexts)])
        self.contexts = self._store(contexts[first])
        self.pointers = EliasFano(np.append(first, len(contexts)).astype(np.uint64), self._store)
        self.successors, self.codes = self._store(successors), self._store(codes)

    def _store(self, values: np.ndarray) -> np.ndarray:
        if not values.size:
            return values
        self.file.write(bytes(-self.file.tell() % 8))
        start = self.file.tell()
        self.file.write(values.tobytes())
        self.file.flush()
        return np.memmap(self.file, values.dtype, "r", start, values.shape)

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Codes of the given pairs, whose contexts are in ascending order; 0 for unknown pairs."""
        out = np.zeros(len(contexts), np.uint8)
        if not len(self.contexts):
            return out
        place = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        asked = np.flatnonzero(self.contexts[place] == contexts)
        low, high = self.pointers.take(place[asked]), self.pointers.take(place[asked] + 1)
        while len(asked):  # halve each context's own range of successors
            middle = (low + high) // 2
            found, wanted = self.successors[middle], successors[asked]
            out[asked] = np.where(found == wanted, self.codes[middle], out[asked])
            low, high = np.where(found < wanted, middle + 1, low), np.where(found < wanted, high, middle)
            more = (low < high) & (found != wanted)
            asked, low, high = asked[more], low[more], high[more]
        return out


def _code(share: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-QUANTA * np.log10(share)) + 1, 1, 255).astype(np.uint8)


SHARE_OF_CODE = np.append(0, 10 ** (-np.arange(255) / QUANTA))


def _make_block(number: int, doc_ids: list, learn: list, hashes: list, lengths: list) -> tuple:
    """A block's row: its texts as numbers of its own distinct words, the most common first."""
    words, sequence, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    sequence, ends = place[sequence], np.cumsum(np.concatenate(lengths))
    learnt = np.repeat(np.concatenate(learn), np.diff(ends, prepend=0))
    counts = np.bincount(sequence[learnt], minlength=len(words)).astype(np.uint32)
    signed_ends = np.where(np.concatenate(learn), ends, -ends)  # negative: not learnt from
    return number, len(sequence), np.concatenate(doc_ids), signed_ends, sequence, words[order], counts


def make_blocks(documents: DataFrame, tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Rows of BLOCKS from doc_id, text and learn (whether the model may learn from the text)."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ids, learn = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "learn"))
            for i, data, offsets in slices(*utf8(batch.column("text"))):
                found, texts = hash_words(data, offsets, IS_WORD), slice(i, i + len(offsets) - 1)
                ended = np.insert(np.maximum(found.hash, END + np.uint64(1)), found.first[1:], END)
                parts.append((ids[texts], learn[texts], ended, np.diff(found.first) + 1))
                size += len(ended)
                if size >= tokens:
                    yield from _table(BLOCKS, [_make_block(number, *zip(*parts))]).to_batches()
                    number, parts, size = number + 1, [], 0
        if parts:
            yield from _table(BLOCKS, [_make_block(number, *zip(*parts))]).to_batches()

    return documents.select("doc_id", "text", "learn").mapInArrow(blocks, BLOCKS)


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the places where it does."""
    order = np.argsort(shard, kind="stable")
    bounds = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0)) if len(shard) else []
    for start, stop in zip(bounds, [*bounds[1:], len(shard)]):
        yield int(shard[order[start]]), order[start:stop]


def count_words(blocks: DataFrame, shards: int) -> DataFrame:
    """Rows of WORDS_ANSWERED: corpus-wide numbers (0: never learnt) and counts of each block's words.

    One row of each shard has its sums of tokens and of known words.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(batch.column(c) for c in ("block", "words", "counts"))):
                words, counts = _values(words, np.uint64), _values(counts, np.uint32)
                shard = (words % np.uint64(shards)).astype(np.int64)
                rows = [(block.as_py(), s, words[at], counts[at]) for s, at in _by_shard(shard)]
                yield from _table(WORDS_ASKED, rows).to_batches()

    def answer(asked: pa.Table) -> pa.Table:
        words = [_values(x, np.uint64) for x in asked["words"]]
        counts = np.concatenate([_values(x, np.uint32) for x in asked["counts"]])
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)
        shard, known = asked["shard"][0].as_py(), total > 0
        numbers = np.where(known, np.cumsum(known) * shards - shard, 0)
        rows, start = [], 0
        for block, size in zip(asked["block"].to_pylist(), map(len, words)):
            at = place[start : start + size]
            sums = (0, 0) if start else (int(total.sum()), int(known.sum()))
            rows.append((block, shard, numbers[at], total[at], *sums))
            start += size
        return _table(WORDS_ANSWERED, rows)

    asked = blocks.select("block", "words", "counts").mapInArrow(ask, WORDS_ASKED)
    return asked.groupBy("shard").applyInArrow(answer, WORDS_ANSWERED)


class Block:
    """A block's texts with the answers about its words, and its distinct pairs of known words."""

    def __init__(self, row: pa.Table, answers: pa.Table, shards: int, tokens: int):
        first = {name: row[name][0] for name in ("doc_ids", "ends", "sequence", "words")}
        self.doc_ids, ends = _values(first["doc_ids"], np.int64), _values(first["ends"], np.int64)
        self.ends, self.learn = np.abs(ends), ends > 0
        self.sequence, words = _values(first["sequence"], np.uint32), _values(first["words"], np.uint64)
        self.numbers, self.counts = np.zeros((2, len(words)), np.int64)
        answered = {s: i for i, s in enumerate(answers["shard"].to_pylist()) if answers["numbers"][i].is_valid}
        for shard, at in _by_shard((words % np.uint64(shards)).astype(np.int64)):
            self.numbers[at] = _values(answers["numbers"][answered[shard]], np.int64)
            self.counts[at] = _values(answers["counts"][answered[shard]], np.int64)
        # A text's first word follows the end of a text.
        before = np.append(np.uint32(0), self.sequence[:-1])
        before[np.append(0, self.ends[:-1])] = self.sequence[self.ends - 1]
        self.before = before
        usable = (self.counts[before] > 0) & (self.counts[self.sequence] > 0)
        self.at = np.flatnonzero(usable)
        key = before[self.at].astype(np.uint64) << np.uint64(32) | self.sequence[self.at]
        pairs, self.pair = np.unique(key, return_inverse=True)
        self.context, self.successor = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64)
        # A context is split over as many shards as its share of the corpus fills.
        parts = 1 + self.counts[self.context] * shards // max(1, tokens)
        spread = self.numbers[self.successor] % parts
        self.shard = ((mix(self.numbers[self.context].astype(np.uint64)) % np.uint64(shards)).astype(np.int64) + spread) % shards

    def by_shard(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pairs of each shard, in ascending order of the context's number."""
        rank = np.argsort(self.numbers[self.context], kind="stable")
        for shard, at in _by_shard(self.shard[rank]):
            yield shard, rank[at]


def find_pairs(blocks: DataFrame, words: DataFrame, shards: int, tokens: int) -> DataFrame:
    """Rows of PAIRS_ANSWERED: the codes of each block's distinct pairs, from the trie of all blocks."""

    def ask(row: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(row, answers, shards, tokens)
        learnt = np.repeat(block.learn, np.diff(block.ends, prepend=0))[block.at]
        counts = np.bincount(block.pair[learnt], minlength=len(block.context)).astype(np.uint32)
        rows = []
        for shard, at in block.by_shard():
            context = block.context[at]
            first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
            sizes = np.diff(np.append(first, len(at))).astype(np.uint32)
            numbers, totals = block.numbers[context[first]], block.counts[context[first]].astype(np.float32)
            rows.append((row["block"][0].as_py(), shard, numbers, totals, sizes, block.numbers[block.successor[at]], counts[at]))
        return _table(PAIRS_ASKED, rows)

    def answer(asked: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([_values(x, kind) for x in asked[name]])

        blocks = [_values(x, np.int64) for x in asked["successors"]]
        sizes, successors = joined("sizes", np.uint32), np.concatenate(blocks)
        context, total = (np.repeat(joined(*c), sizes) for c in (("contexts", np.int64), ("totals", np.float32)))
        counts = joined("counts", np.uint32)
        learnt = np.flatnonzero(counts)
        learnt = learnt[np.lexsort((successors[learnt], context[learnt]))]
        c, s = context[learnt], successors[learnt]
        first = np.flatnonzero(np.append(True, (c[1:] != c[:-1]) | (s[1:] != s[:-1]))[: len(c)])
        sums = np.add.reduceat(counts[learnt], first, dtype=np.int64) if len(first) else np.zeros(0)
        trie = Trie(c[first], s[first], _code(sums / (total[learnt[first]] + PRIOR)))
        rows, start = [], 0
        for block, shard, size in zip(asked["block"].to_pylist(), asked["shard"].to_pylist(), map(len, blocks)):
            some = slice(start, start + size)
            rows.append((block, shard, trie.find(context[some], successors[some])))
            start = some.stop
        return _table(PAIRS_ANSWERED, rows)

    asked = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(ask, PAIRS_ASKED)
    return asked.groupBy("shard").applyInArrow(answer, PAIRS_ANSWERED)


def score_texts(
    documents: DataFrame, learn: Column, block_tokens: int = BLOCK_TOKENS, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Score every text by a model of those for which ``learn`` is true.

    ``documents`` has doc_id and text.  Words are what white space separates, with A-Z in lower case; an
    end follows each text and counts as a token.  Returns doc_id, n_tokens, n_known (tokens that were
    learnt), train_tokens, base_score and score: log10 probabilities of the text by single words and by the
    word-pair model.  A null text counts as empty, a null ``learn`` as false.
    """
    spark = documents.sparkSession
    path = f"{work_root(spark)}/ngram_model/{uuid.uuid4().hex}"
    given = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    # Small row groups, as a row holds a whole block.
    make_blocks(given, block_tokens).write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = blocks.agg(F.sum("tokens")).first()[0] or 0
    shards = 1 + size // shard_tokens
    words = cut(count_words(blocks, shards))
    blocks = blocks.drop("counts")
    tokens, known = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("known")).first())
    answers = words.select("block", "shard", "numbers", "counts")
    pairs = find_pairs(blocks, answers, shards, tokens)

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(row, answers, shards, tokens)
        codes = np.zeros(len(block.context), np.uint8)
        answered = {s: i for i, s in enumerate(answers["shard"].to_pylist()) if answers["codes"][i].is_valid}
        for shard, at in block.by_shard():
            codes[at] = _values(answers["codes"][answered[shard]], np.uint8)
        single = (block.counts + 0.5) / (tokens + 0.5 * (known + 1))
        total = block.counts[block.before] + PRIOR
        chance = single[block.sequence] * PRIOR / total
        chance[block.at] += SHARE_OF_CODE[codes[block.pair]]
        starts = np.append(0, block.ends[:-1])
        sums = [np.add.reduceat(x, starts) for x in (np.log10(single)[block.sequence], np.log10(chance))]
        heard = np.add.reduceat(block.counts[block.sequence] > 0, starts, dtype=np.int64)
        columns = [block.doc_ids, block.ends - starts, heard, *sums]
        return pa.table([pa.array(x) for x in columns], names=[field.split()[0] for field in SCORES.split(", ")])

    told = answers.unionByName(pairs, allowMissingColumns=True)
    scored = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, SCORES)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out() -> Column:
    """Whether a document is kept back from learning: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def document_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of the documents that are not held out."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
