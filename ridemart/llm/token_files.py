"""Token ids as compressed files with access to single documents.

The files are a Parquet table in ascending ``doc_id`` order.  A row is a block of documents: the
documents' ids, their numbers of tokens, where each one's frame starts in ``payload``, and the
hash of the shared zstandard dictionary.  Each document is a frame of its own, so one document is
read by decompressing a few hundred bytes, and the index columns are read without the payload.
The dictionary is trained on serialised id arrays of a bounded sample of documents, which lets
short documents compress well.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ridemart.llm.pool import WordPool
from ridemart.session import work_root
from ridemart.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WORD_END = "</w>"
# Letters that normalising leaves alone, and the marks that never join the letters before them.
STEM = re.compile("[a-zß-öø-ÿ]+")
MARKED_STEM = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
SAMPLE_DOCUMENTS = 400
# Characters of a sampled document that the dictionary is trained on.
SAMPLE_CHARACTERS = 20_000
DICTIONARY_BYTES = 32_768
BLOCK_BYTES = 1 << 20
# Bytes of text encoded at once, beside one document of any length.
TEXT_BYTES = 1 << 23
FILE_SCHEMA = (
    "part int, before long, dictionary long, doc_ids array<long>, tokens array<long>, offsets array<long>, payload binary"
)


@dataclass
class TokenFiles:
    """Where the files lie, and the dictionary that reads them."""

    path: str
    dictionary: bytes

    @property
    def dictionary_hash(self) -> int:
        return zlib.crc32(self.dictionary)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default TOKENIZER_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _pool(tokenizer: str) -> WordPool:
    """Encodes parts of words: stems of plain letters in lower case, the marks behind them, and other words whole."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    # For many stems at once: they need no normalising, and each ends in a token that closes a word.
    bare = Tokenizer(model.model)
    bare.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    closing = np.zeros(model.get_vocab_size(), bool)
    closing[[i for token, i in model.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode_parts(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        stem = np.array([STEM.fullmatch(x) is not None for x in parts])
        stems = " ".join(x for x, plain in zip(parts, stem) if plain)
        stem_ids = np.array(bare.encode_batch_fast([stems], add_special_tokens=False)[0].ids, np.int64)
        others = [x for x, plain in zip(parts, stem) if not plain]
        other_ids = [e.ids for e in model.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.empty(len(parts), np.int64)
        sizes[stem] = np.diff(np.flatnonzero(closing[stem_ids]), prepend=-1)
        sizes[~stem] = [len(x) for x in other_ids]
        ids, in_stem = np.empty(sizes.sum(), np.int64), np.repeat(stem, sizes)
        ids[in_stem], ids[~in_stem] = stem_ids, [i for x in other_ids for i in x]
        return ids, sizes

    return WordPool(encode_parts)


def _encode_words(words: pa.Array, tokenizer: str) -> pa.ListArray:
    """Token ids of each word.

    The tokenizer lowers case and parts letters from marks.  So a word that is a stem of plain
    letters with marks behind has the ids of both, and each stem is encoded once for all its words.
    """
    found = pc.extract_regex(words, MARKED_STEM)
    heads = pc.coalesce(pc.utf8_lower(pc.struct_field(found, "stem")), words)
    tails = pc.fill_null(pc.struct_field(found, "marks"), "")
    parts = pa.concat_arrays([heads, tails]).dictionary_encode()
    of_parts = _pool(tokenizer).lists(list(zip(parts.dictionary.to_pylist())))
    in_turn = parts.indices.to_numpy().reshape(2, -1).T.ravel()
    ids = of_parts.take(pa.array(in_turn))
    return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.arange(0, len(ids) + 1, 2))), ids.values)


def encode_texts(texts: pa.Array, tokenizer: str) -> list[np.ndarray]:
    """Token ids of each text with the end id; a null text has only that.

    The tokenizer drops white space, so no token spans it, and each distinct word is encoded once.
    """
    split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    ids = _encode_words(words.dictionary, tokenizer).take(words.indices)
    values, end = ids.values.to_numpy().astype("<u4"), np.array([END_ID], "<u4")
    ends = ids.offsets.to_numpy()[split.offsets.to_numpy()]
    return [np.concatenate([values[a:b], end]) for a, b in zip(ends[:-1], ends[1:])]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in runs that hold less than TEXT_BYTES of text after their first document."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(a, b - a)


def train_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from the SAMPLE_DOCUMENTS documents with the least hashes of their ids.

    The ids are chosen first, so that no more texts than these are sent to the driver.
    Empty if there is too little text to train one; frames then use no dictionary.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()
    sample = documents.where(F.col("doc_id").isin([r["doc_id"] for r in chosen])).limit(SAMPLE_DOCUMENTS)
    rows = sample.select(F.left("text", F.lit(SAMPLE_CHARACTERS)).alias("text")).collect()
    ids = encode_texts(pa.array([r["text"] for r in rows], pa.string()), tokenizer)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x.tobytes() for x in ids]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> TokenFiles:
    """Encode every document (doc_id, text) and write the files below ``path``."""
    dictionary = train_dictionary(documents, tokenizer)
    files = TokenFiles(path, dictionary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        part, before = TaskContext.get().partitionId(), 0

        def block(ids: list, tokens: list, frames: list) -> pa.RecordBatch:
            offsets = np.append(0, np.cumsum([len(x) for x in frames]))
            row = [part, before, files.dictionary_hash, ids, tokens, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        names = ["part", "before", "dictionary", "doc_ids", "tokens", "offsets", "payload"]
        longs = pa.list_(pa.int64())
        types = [pa.int32(), pa.int64(), pa.int64(), longs, longs, longs, pa.binary()]
        ids, tokens, frames, size = [], [], [], 0
        for batch in batches:
            for some in _slices(batch):
                encoded = encode_texts(some.column("text"), tokenizer)
                for doc_id, x in zip(some.column("doc_id").to_pylist(), encoded):
                    frames.append(compressor.compress(x.tobytes()))
                    ids.append(doc_id)
                    tokens.append(len(x))
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield block(ids, tokens, frames)
                        before += sum(tokens)
                        ids, tokens, frames, size = [], [], [], 0
        if ids:
            yield block(ids, tokens, frames)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, FILE_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    stored = documents.sparkSession.createDataFrame([(files.dictionary_hash, dictionary)], "hash long, content binary")
    stored.coalesce(1).write.parquet(f"{path}/dictionary")
    return files


def open_token_files(spark: SparkSession, path: str) -> TokenFiles:
    return TokenFiles(path, bytes(spark.read.parquet(f"{path}/dictionary").first()["content"]))


def _frames(files: TokenFiles, payload: bytes, offsets: list[int]) -> Iterator[np.ndarray]:
    shared = zstandard.ZstdCompressionDict(files.dictionary) if files.dictionary else None
    reader = zstandard.ZstdDecompressor(dict_data=shared)
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield np.frombuffer(reader.decompress(payload[a:b]), "<u4")


def read_document(spark: SparkSession, files: TokenFiles, doc_id: int) -> list[int] | None:
    """One document's ids: reads its block's index and decompresses its frame alone."""
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    blocks = spark.read.parquet(f"{files.path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id)))
    first, last = F.element_at("offsets", at), F.element_at("offsets", at + 1)
    frame = F.substring("payload", (first + 1).cast("int"), (last - first).cast("int"))
    row = blocks.select(frame.alias("frame")).first()
    return row and next(_frames(files, bytes(row["frame"]), [0, len(row["frame"])])).tolist()


def describe_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Read all files back: doc_id, start (tokens of all documents before), n_tokens and the
    checksum of the ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = list(_frames(files, row["payload"], row["offsets"]))
                sizes = np.array([len(x) for x in ids])
                columns = [row["doc_ids"], row["start"] + np.cumsum(sizes) - sizes, sizes]
                columns.append(np.array([zlib.crc32(x.tobytes()) for x in ids]))
                columns = [pa.array(x, pa.int64()) for x in columns]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(FILE_SCHEMA).parquet(f"{files.path}/blocks")
    # One row per written partition, so the running total is short however many documents there are.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before"))
    read = placed.select("doc_ids", "offsets", "payload", "start")
    return read.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` to a new folder and describe what they hold."""
    path = f"{work_root(spark)}/token_files/{uuid.uuid4().hex}"
    files = write_token_files(read_table(spark, data_dir, "documents"), path, read_tokenizer(tokenizer))
    return describe_token_files(spark, files)
