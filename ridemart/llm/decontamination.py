"""Finding test passages in training documents through a positional inverted index.

The index keeps, for each shard of documents and each word that occurs in a test text, the sorted
list of places where it occurs.  A phrase is found by starting from the list of its rarest word,
moved back by the word's place in the phrase, and keeping the starts that the next rarest word's
list confirms, until all words have been used or no start is left.

Words are those of :mod:`ridemart.llm.words`.  Test texts are searched for in blocks of bounded
size, so that neither the driver nor a task holds more than one block of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.graphs import cut
from ridemart.llm.pool import for_a_map
from ridemart.llm.words import hash_words, slices, utf8
from ridemart.sources.tables import read_table

# Words of a test text that must follow each other in a document to count as an occurrence.
WINDOW_WORDS = 13
# A text is near a test text if this many of the rarest words of that lie within this reach of the rarest.
NEAR_WORDS = 6
NEAR_REACH = 40
# Bytes of test texts searched for at once.
BLOCK_BYTES = 1 << 20
# Words of documents in one shard of the index, unless a single document has more.
SHARD_WORDS = 1 << 22

INDEX_SCHEMA = "docs array<long>, digests array<long>, first array<long>, terms binary, starts binary, places binary"
MATCH_SCHEMA = (
    "doc_id long, digest long, n_words long, items array<string>, near_items array<string>, "
    "spans array<struct<start:long,end:long>>"
)


@dataclass
class Phrase:
    """A test text as indexes into the vocabulary."""

    item: str
    terms: np.ndarray


def read_phrases(rows: list) -> tuple[np.ndarray, list[Phrase]]:
    """The vocabulary of test texts, as sorted word hashes, and the texts in terms of it."""
    words = hash_words(*utf8(pa.array([r["text"] for r in rows], pa.string())))
    vocabulary, terms = np.unique(words.hash, return_inverse=True)
    phrases = [Phrase(r["item_id"] or "", terms[words.first[i] : words.first[i + 1]]) for i, r in enumerate(rows)]
    return vocabulary, [p for p in phrases if len(p.terms)]


def build_index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Postings of the vocabulary's words in ``documents`` (doc_id, text), a row per shard.

    Documents are listed by doc_id and a digest of the text.
    """

    def listed(column: list) -> pa.Array:
        values = pa.concat_arrays(column)
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def shard(docs: list, digests: list, counts: list, postings: list) -> pa.RecordBatch:
        packed = np.sort(np.concatenate(postings))
        terms, starts = np.unique(packed >> np.uint64(32), return_index=True)
        columns = [
            listed(docs),
            listed(digests),
            pa.array([np.append(0, np.cumsum(np.concatenate(counts)))], pa.list_(pa.int64())),
            pa.array([terms.astype(np.uint32).tobytes()], pa.binary()),
            pa.array([starts.astype(np.uint32).tobytes()], pa.binary()),
            pa.array([packed.astype(np.uint32).tobytes()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["docs", "digests", "first", "terms", "starts", "places"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, digests, counts, postings, size = [], [], [], [], 0
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for i, data, offsets in slices(*utf8(batch.column("text"))):
                words = hash_words(data, offsets)
                if size and size + len(words.hash) > SHARD_WORDS:
                    yield shard(docs, digests, counts, postings)
                    docs, digests, counts, postings, size = [], [], [], [], 0
                term = np.searchsorted(vocabulary, words.hash)
                at = np.flatnonzero(np.append(vocabulary, 0)[term] == words.hash) if len(vocabulary) else term[:0]
                postings.append(term[at].astype(np.uint64) << np.uint64(32) | (at + size).astype(np.uint64))
                docs.append(ids.slice(i, len(offsets) - 1))
                digests.append(batch.column("digest").slice(i, len(offsets) - 1))
                counts.append(np.diff(words.first))
                size += len(words.hash)
        if docs:
            yield shard(docs, digests, counts, postings)

    return documents.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(for_a_map(build), INDEX_SCHEMA)


def count_terms(index: DataFrame, size: int) -> np.ndarray:
    """How often each word of a vocabulary of ``size`` words occurs in the whole index."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for terms, starts, n in zip(*(c.to_pylist() for c in batch.columns)):
                total[np.frombuffer(terms, np.uint32)] += np.diff(np.append(np.frombuffer(starts, np.uint32), n // 4))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    parts = index.select("terms", "starts", F.length("places").cast("long").alias("bytes"))
    total = np.zeros(size, np.int64)
    for term, n in parts.mapInArrow(lengths, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


def _confirmed(starts: np.ndarray, places: np.ndarray, offset: int) -> np.ndarray:
    """The phrase starts for which a word's list has the place ``offset`` words on."""
    at = np.searchsorted(places, starts + offset)
    return starts[places[np.minimum(at, len(places) - 1)] == starts + offset]


def phrase_starts(lists: dict[int, np.ndarray], terms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where a phrase begins; ``order`` has its words' places in the phrase, rarest word first."""
    starts = np.zeros(0, np.int64)
    for k, offset in enumerate(order.tolist()):
        places = lists.get(int(terms[offset]))
        if places is None:
            return starts[:0]
        starts = places - offset if k == 0 else _confirmed(starts, places, offset)
        if not len(starts):
            break
    return starts


def near_places(lists: dict[int, np.ndarray], terms: list[int]) -> np.ndarray:
    """Places of the first word given that have all other words within NEAR_REACH words."""
    places = lists.get(terms[0], np.zeros(0, np.int64))
    for term in terms[1:]:
        other = lists.get(term)
        if other is None or not len(places):
            return places[:0]
        at = np.searchsorted(other, places)
        after = other[np.minimum(at, len(other) - 1)]
        before = other[np.maximum(at - 1, 0)]
        places = places[np.minimum(np.abs(after - places), np.abs(places - before)) <= NEAR_REACH]
    return places


def _search(phrases: list[Phrase], frequency: np.ndarray) -> Callable:
    def lists_of(owners: np.ndarray, values: np.ndarray, docs: int, items: np.ndarray) -> pa.Array:
        pairs = np.unique(owners * len(items) + values)
        ends = np.searchsorted(pairs // len(items), np.arange(docs + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(items, pa.string()).take(pa.array(pairs % len(items))))

    names = ["doc_id", "digest", "n_words", "items", "near_items", "spans"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, rarest = [], []
        for i, phrase in enumerate(phrases):
            size = min(WINDOW_WORDS, len(phrase.terms))
            for k in range(len(phrase.terms) - size + 1):
                terms = phrase.terms[k : k + size]
                windows.append((i, terms, np.argsort(frequency[terms], kind="stable")))
            distinct = np.unique(phrase.terms)
            rarest.append(distinct[np.argsort(frequency[distinct], kind="stable")][:NEAR_WORDS].tolist())
        rare = {term for terms in rarest for term in terms}
        items, item_of = np.unique(np.array([p.item for p in phrases] or [""], object), return_inverse=True)
        for batch in batches:
            for row in batch.to_pylist():
                first, docs = np.array(row["first"]), len(row["docs"])
                places = np.frombuffer(row["places"], np.uint32).astype(np.int64)
                cuts = np.frombuffer(row["starts"], np.uint32)[1:].astype(np.int64)
                lists = dict(zip(np.frombuffer(row["terms"], np.uint32).tolist(), np.split(places, cuts)))
                doc_of = lambda at: np.searchsorted(first, at, "right") - 1
                # The same places with documents further apart than any words that count as close.
                gaps = np.arange(docs + 1) * (NEAR_REACH + 1)
                apart = {term: lists[term] + gaps[doc_of(lists[term])] for term in rare if term in lists}
                cover = np.zeros(first[-1] + 1, np.int64)
                exact, near = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
                for i, terms, order in windows:
                    starts = phrase_starts(lists, terms, order)
                    if len(starts):
                        starts = starts[starts >= 0]
                        owner = doc_of(starts)
                        inside = starts + len(terms) <= first[owner + 1]
                        starts, owner = starts[inside], owner[inside]
                        cover[starts] += 1
                        cover[starts + len(terms)] -= 1
                        exact.append(np.stack([owner, np.full(len(owner), item_of[i])]))
                for i, terms in enumerate(rarest):
                    owner = np.unique(np.searchsorted(first + gaps, near_places(apart, terms), "right") - 1)
                    near.append(np.stack([owner, np.full(len(owner), item_of[i])]))
                hit = np.append(np.cumsum(cover)[:-1] > 0, False)
                begins = np.zeros(len(hit), bool)
                begins[first] = True
                start = np.flatnonzero(hit & (begins | ~np.append(False, hit[:-1])))
                end = np.flatnonzero(hit & np.append(begins[1:] | ~hit[1:], True)) + 1
                base = first[doc_of(start)]
                spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
                columns = [
                    pa.array(row["docs"], pa.int64()),
                    pa.array(row["digests"], pa.int64()),
                    pa.array(np.diff(first)),
                    lists_of(*np.concatenate(exact, 1), docs, items),
                    lists_of(*np.concatenate(near, 1), docs, items),
                    pa.ListArray.from_arrays(np.searchsorted(start, first).astype(np.int32), spans),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return search


def find_passages(documents: DataFrame, tests: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Occurrences of test texts (item_id, text) in every document (doc_id, text).

    Returns a row per document, also where ids repeat or are null: doc_id, n_words, items (ids of test
    texts of which WINDOW_WORDS words in a row occur, or all words of a shorter text), near_items (ids
    of test texts whose rarest words occur close together) and spans (word ranges that exact
    occurrences cover, disjoint).  Ids are distinct and in order, also where test texts share one.
    Null texts have no words; test texts without words are never found; a null item_id reads as
    an empty one.
    """
    tests = tests.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    found = []
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        vocabulary, phrases = read_phrases(rows)
        index = cut(build_index(documents, vocabulary))
        search = _search(phrases, count_terms(index, len(vocabulary)))
        found.append(index.mapInArrow(for_a_map(search), MATCH_SCHEMA))
    if blocks == 1:
        return found[0].drop("digest")
    merged = found[0]
    for part in found[1:]:
        merged = merged.union(part)
    # Documents that are equal in id and text have equal rows: they are merged as one and then repeated.
    gather = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("items", "near_items", "spans")]
    copies = (F.count("*") / blocks).cast("int").alias("copies")
    merged = merged.groupBy("doc_id", "digest").agg(F.first("n_words").alias("n_words"), *gather, copies)
    joined = """aggregate(spans, cast(array() as array<struct<start:bigint,end:bigint>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                  'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))"""
    merged = merged.withColumn("spans", F.expr(joined)).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return merged.drop("digest", "copies", "copy")


def contamination(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """How much of every document is test text: a document is contaminated if at least one word
    in twenty lies in an occurrence of a test text.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the found ids, sorted as strings and
    joined by commas), contaminated and n_near_items.
    """
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_passages(documents, tests).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the texts of ``benchmark``."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
