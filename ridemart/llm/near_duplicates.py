"""Near-duplicate documents by probability minimum hashing.

1. Every document becomes a set of five-word shingles, weighted by how often each occurs in it.
   Documents with equal sets are one text from here on, represented by the least id.
2. Each shingle sends hashed arrivals of a Poisson process, whose rate is its weight, to random
   slots; a slot keeps the earliest.  Two texts agree in a slot with their probability Jaccard
   similarity.  A shingle stops as soon as its next arrival is later than all slots of its text.
   The same is done with all weights equal to 1, where texts agree with the Jaccard similarity of
   their sets, so that texts also meet if they differ in how often a passage repeats.
3. Slots are joined into bands.  Texts that agree in a whole band meet in a bucket.
4. In each bucket one text, the one that meets most others, is compared with the rest by the
   exact Jaccard similarity of the shingle sets.  This puts most of a large group in one class
   without listing its pairs.
5. Texts of buckets that still hold several classes are compared by their rarest shingles: two
   texts that are alike share one of them, early enough in both for the rest to be alike.  This
   leaves out no pair that could join two classes, and texts that only have the common part of a
   large group in common don't become pairs.

With 20 bands of 4 slots for either weighting, two texts whose sets have a similarity of 0.8 share
no bucket in 3 of 100,000 cases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.llm.graphs import components, cut
from ridemart.llm.pool import for_a_task
from ridemart.llm.words import FACTORS, count_values, hash_words, mix, shingles, slices, utf8
from ridemart.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_SLOTS = 4
_LATE = np.uint64(2**64 - 1)


def _weighted_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text (as 52 bits) with the text's index and their counts."""
    hashed, text = shingles(hash_words(data, offsets), SHINGLE_WORDS)
    values, counts = count_values(text.astype(np.uint64) << np.uint64(52) | hashed >> np.uint64(12))
    return values & np.uint64((1 << 52) - 1), (values >> np.uint64(52)).astype(np.int64), counts


def signatures(items: np.ndarray, owner: np.ndarray, weight: np.ndarray, owners: int, slots: int) -> np.ndarray:
    """For each owner, the item that arrives first in each slot (32 bits of it)."""
    best = np.full(owners * slots, _LATE)
    time = np.zeros(len(items), np.float32)
    step = 0
    while len(items):
        step = (step + 0xD1342543DE82EF95) % 2**64
        draw = mix(items + np.uint64(step))
        time = time - np.log((draw >> np.uint64(11)).astype(np.float32) * 2.0**-53 + 2.0**-60) / weight
        slot = ((draw & np.uint64(2047)) * np.uint64(slots) >> np.uint64(11)).astype(np.int64)
        time = np.maximum(time, 0).astype(np.float32)
        arrival = time.view(np.uint32).astype(np.uint64) << np.uint64(32) | items >> np.uint64(20)
        np.minimum.at(best, owner * slots + slot, arrival)
        open_yet = arrival < best.reshape(owners, slots).max(1)[owner]
        items, owner, weight, time = items[open_yet], owner[open_yet], weight[open_yet], time[open_yet]
    return (best & np.uint64(2**32 - 1)).reshape(owners, slots)


def _band_keys(items: np.ndarray, owner: np.ndarray, weight: np.ndarray, owners: int) -> np.ndarray:
    """For each owner, a key per band; keys of different bands differ."""
    slots = signatures(items, owner, weight.astype(np.float32), owners, BANDS * BAND_SLOTS)
    bands = slots.reshape(owners, BANDS, BAND_SLOTS) * FACTORS[:BAND_SLOTS]
    return mix(bands.sum(2, dtype=np.uint64) + FACTORS[np.newaxis, 10 : 10 + BANDS])


def _sketch(texts: pa.Array) -> pa.Array:
    """Two digests of each text's shingle set, its size, and its distinct band keys."""
    digests, sizes = np.zeros((2, len(texts)), np.uint64), np.zeros(len(texts), np.int64)
    keys, lengths = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    data, offsets = utf8(texts)
    for i, d, o in slices(data, offsets):
        docs = len(o) - 1
        items, owner, counts = _weighted_sets(d, o)
        first = np.searchsorted(owner, np.arange(docs + 1))
        sizes[i : i + docs] = np.diff(first)
        for k in (0, 1):
            total = np.append(np.uint64(0), np.cumsum(mix(items + FACTORS[k])))
            digests[k, i : i + docs] = total[first[1:]] - total[first[:-1]]
        weighted = _band_keys(items, owner, counts, docs)
        repeats = np.bincount(owner[counts > 1], minlength=docs) > 0  # in other texts all weights are 1 already
        some, plain = repeats[owner], weighted.copy()
        place = np.cumsum(repeats) - 1
        plain[repeats] = _band_keys(items[some], place[owner[some]], np.ones(some.sum()), int(repeats.sum()))
        kept = np.concatenate([np.ones(weighted.shape, bool), plain != weighted], 1) & (np.diff(first) > 0)[:, None]
        keys.append(np.concatenate([weighted, plain], 1)[kept])
        lengths.append(kept.sum(1))
    for i in np.flatnonzero(sizes == 0):
        digests[0, i] = xxhash.xxh64_intdigest(data[offsets[i] : offsets[i + 1]].tobytes())
    ends = np.cumsum(np.concatenate(lengths)).astype(np.int32)
    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64)))
    columns = [pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)), pa.array(sizes), lists]
    return pa.StructArray.from_arrays(columns, ["content", "content2", "size", "bands"])


def _shingle_set(texts: pa.Array) -> pa.Array:
    """Each text's shingle set as sorted 32-bit hashes."""
    out = [np.zeros(0, np.uint32)]
    sizes = [np.zeros(1, np.int64)]
    for _, d, o in slices(*utf8(texts)):
        items, owner, _ = _weighted_sets(d, o)
        first = np.searchsorted(owner, np.arange(len(o)))
        out.append((items >> np.uint64(20)).astype(np.uint32))
        sizes.append(np.diff(first))
    ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(out).view(np.int32)))


def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    def common(a: np.ndarray, b: np.ndarray) -> int:
        both = np.sort(np.concatenate([a, b]))
        return int(np.count_nonzero(both[1:] == both[:-1]))

    (a, i), (b, j) = ((x.values.to_numpy(), x.offsets.to_numpy()) for x in (left, right))
    same = np.array([common(a[i[k] : i[k + 1]], b[j[k] : j[k + 1]]) for k in range(len(left))], np.float64)
    return pa.array(same / np.maximum(1, np.diff(i) + np.diff(j) - same))


def _near(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are alike."""
    compared = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    return compared.where(F.arrow_udf(_jaccard, "double")("a_set", "b_set") >= similarity).drop("a_set", "b_set")


def _pairs_by_rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts (node, class, set) of two classes that can be alike: a, b, a_class, b_class.

    Shingles are put in order, rarest first.  The first one that two texts share must be followed
    by enough others in both, or they can't have enough in common.
    """
    items = texts.select("node", "class", F.size("set").alias("size"), F.explode("set").alias("item"))
    known = items.groupBy("item").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("texts", "item"))
    placed = items.join(known, "item").withColumn("left", F.col("size") - place + 1)
    early = cut(placed.where((F.col("left") >= similarity * F.col("size") - 1e-6) & (F.col("texts") > 1)).drop("texts"))
    others = early.toDF("item", "b", "b_class", "b_size", "b_left")
    enough = F.least("left", "b_left") >= similarity / (1 + similarity) * (F.col("size") + F.col("b_size")) - 1e-6
    met = early.join(others, "item").where(enough & (F.col("node") < F.col("b")) & (F.col("class") != F.col("b_class")))
    return met.select(F.col("node").alias("a"), "b", F.col("class").alias("a_class"), "b_class").distinct()


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every document: doc_id, class_id.

    ``documents`` has a unique ``doc_id`` (a whole number) and ``text``.  Documents are in one class if
    a chain of pairs joins them in which each pair has a Jaccard similarity of at least
    ``similarity`` between its sets of five-word shingles; ``class_id`` is the class's least
    doc_id.  A text of fewer than five words is one shingle.  Texts without a word are alike
    only if equal; a null text counts as an empty one.
    """
    sketch = F.arrow_udf(for_a_task(_sketch), "content long, content2 long, size long, bands array<long>")
    sketches = cut(documents.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    texts = sketches.groupBy("content", "content2").agg(F.min("doc_id").alias("node"))
    copies = sketches.join(texts, ["content", "content2"])
    members = copies.select("doc_id", "node")

    banded = copies.where("doc_id = node").select("node", "size", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    meetings = cut(banded.join(crowded, "bucket"))
    central = meetings.groupBy("node").agg(F.sum("met").alias("central"))
    wanted = central.select(F.col("node").alias("doc_id"))
    sets = documents.select("doc_id", "text").join(wanted, "doc_id")
    sets = cut(sets.select(F.col("doc_id").alias("node"), F.arrow_udf(for_a_task(_shingle_set), "array<int>")("text").alias("set")))

    live = cut(meetings.drop("met").join(central, "node"))
    leaders = live.groupBy("bucket").agg(F.max(F.struct("central", "node", "size")).alias("l"))
    leaders = leaders.select("bucket", F.col("l.node").alias("a"), F.col("l.size").alias("a_size"))
    alike = F.least("size", "a_size") >= similarity * F.greatest("size", "a_size")
    pairs = live.join(leaders, "bucket").where(alike & (F.col("node") != F.col("a")))
    classes = components(_near(pairs.select("a", F.col("node").alias("b")).distinct(), sets, similarity))

    left = live.join(leaders.select("bucket", F.col("a").alias("node")), ["bucket", "node"], "left_anti")
    left = left.join(classes.toDF("node", "class"), "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed = left.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("greatest"))
    left = left.join(mixed.where("least < greatest").select("bucket"), "bucket", "left_semi").select("node", "class")
    pairs = _pairs_by_rare_shingles(left.distinct().join(sets, "node"), similarity)
    links = _near(pairs, sets, similarity).select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))
    classes = _renamed(classes, components(links))
    named = members.join(classes.toDF("node", "class_id"), "node", "left")
    return named.select("doc_id", F.coalesce("class_id", "node").alias("class_id"))


def _renamed(classes: DataFrame, found: DataFrame) -> DataFrame:
    """Classes of nodes after some classes have been joined to others."""
    old = classes.join(found.toDF("component", "new"), "component", "left")
    kept = old.select("node", F.coalesce("new", "component").alias("component"))
    return kept.union(found.join(classes, "node", "left_anti"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, class_id."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
