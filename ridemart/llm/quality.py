"""Text quality by a factorisation machine.

A text is a sparse vector: its distinct words, hashed, and its statistics (length, letter case,
signs, digits, repetition, word and line lengths), each cut into classes.  The machine gives every
feature a weight and a short vector, and scores a text by its weights and by the dot products of
all pairs of vectors.  The pairs are never listed: their sum is half of the difference between the
square of the sum and the sum of the squares, which takes time in proportion to the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.language import held_out
from ridemart.llm.words import IS_WORD, hash_words, slices, utf8
from ridemart.sources.tables import read_table

WORD_FEATURES = 1 << 16
CLASSES = 24
FACTORS = 4
# Labelled texts that a machine is fitted on at most.
SAMPLE_TEXTS = 8000
EPOCHS = 12
BATCH = 64
RATE = 0.1
GOOD_FROM = 0.3

# Signs whose share of a text is a feature, and byte classes.
SIGNS = "!?.,;:|*%#&$@<>{}[]()/\\=+-_~^\"'`"
_GROUPS = [np.frombuffer(s.encode(), np.uint8) for s in ("!", "?", ".", ",", "|", "*%#&$@", "<>{}[]/\\=+_~^`", SIGNS)]
_GROUPS += [np.arange(a, b, dtype=np.uint8) for a, b in ((65, 91), (48, 58), (128, 255), (10, 11), (32, 33))]
_IN_GROUP = np.stack([np.isin(np.arange(256), g) for g in _GROUPS])
STATISTICS = len(_GROUPS) + 6
FEATURES = WORD_FEATURES + STATISTICS * CLASSES


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sums of its vectors; every text has features."""
        scaled = self.vectors[index] * value[:, None]
        total = np.add.reduceat(scaled, first)
        pairs = (total**2 - np.add.reduceat(scaled**2, first)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[index] * value, first) + pairs, total


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Classes of a share between 0 and 1: finer for small shares."""
    return np.ceil(np.log2(1 + 4095 * np.minimum(1, part / np.maximum(whole, 1))) * 1.9).astype(np.int64)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indexes and values of texts end to end, and where each text's features begin."""
    docs, size = len(offsets) - 1, np.diff(offsets)
    words = hash_words(data, offsets)
    count = np.diff(words.first)
    seen = np.unique(words.text.astype(np.uint64) << np.uint64(52) | words.hash >> np.uint64(12))
    owner = (seen >> np.uint64(52)).astype(np.int64)
    distinct = np.bincount(owner, minlength=docs)
    again = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    repeated = np.bincount(words.text[1:][again], minlength=docs)
    totals = np.stack([np.append(0, np.cumsum(g[data])) for g in _IN_GROUP])
    groups = totals[:, offsets[1:]] - totals[:, offsets[:-1]]
    letters = np.append(0, np.cumsum(IS_WORD[data]))
    letters = letters[offsets[1:]] - letters[offsets[:-1]]
    logs = lambda x: np.minimum(CLASSES - 1, np.log2(1 + x) * 1.3).astype(np.int64)
    statistics = [_share(g, size) for g in groups]
    statistics += [_share(repeated, count), _share(distinct, count), _share(letters, size)]
    statistics += [logs(size), logs(letters / np.maximum(count, 1) * 4), logs(size / (groups[-2] + 1))]
    place = WORD_FEATURES + np.arange(STATISTICS) * CLASSES
    statistics = np.minimum(np.stack(statistics, 1), CLASSES - 1) + place
    all_owners = np.concatenate([owner, np.repeat(np.arange(docs), STATISTICS)])
    index = np.concatenate([(seen & np.uint64(WORD_FEATURES - 1)).astype(np.int64), statistics.ravel()])
    value = np.concatenate([0.5 / np.sqrt(np.maximum(distinct, 1))[owner], np.full(docs * STATISTICS, 0.5)])
    order = np.argsort(all_owners, kind="stable")
    return index[order], value[order], np.append(0, np.cumsum(distinct + STATISTICS))


def fit(texts: pa.Array, good: np.ndarray, epochs: int = EPOCHS) -> Machine:
    """Fit by gradient steps with a rate that falls for each feature with its past gradients."""
    random = np.random.default_rng(7)
    machine = Machine(0.0, np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, FACTORS)))
    if not len(texts):
        return machine
    parts = [features(d, o) for _, d, o in slices(*utf8(texts))]
    index, value = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    first = np.append(0, np.cumsum(np.concatenate([np.diff(p[2]) for p in parts])))
    past_w, past_v, past_b = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2), 1e-2
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for k in range(0, len(order), BATCH):
            some = order[k : k + BATCH]
            sizes = first[some + 1] - first[some]
            begin = np.append(0, np.cumsum(sizes))
            at = np.arange(begin[-1]) + np.repeat(first[some] - begin[:-1], sizes)
            i, x = index[at], value[at]
            raw, total = machine.raw(i, x, begin[:-1])
            error = np.repeat((1 / (1 + np.exp(-raw)) - good[some]) / len(some), sizes)
            feature, where = np.unique(i, return_inverse=True)
            own = machine.vectors[i] * x[:, None]
            slope_w = np.bincount(where, error * x)
            each = (error * x)[:, None] * (np.repeat(total, sizes, 0) - own)
            slope_v = np.stack([np.bincount(where, each[:, f]) for f in range(FACTORS)], 1)
            past_w[feature] += slope_w**2
            past_v[feature] += slope_v**2
            machine.weights[feature] -= RATE * slope_w / np.sqrt(past_w[feature])
            machine.vectors[feature] -= RATE / 2 * slope_v / np.sqrt(past_v[feature])
            slope = float((1 / (1 + np.exp(-raw)) - good[some]).mean())
            past_b += slope**2
            machine.bias -= RATE * slope / past_b**0.5
    return machine


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> Machine:
    """Fit on documents (doc_id, text) with labels (doc_id, quality: 1 good, 0 bad).

    Of more than ``sample`` labels, those with the least hashes of their ids are used, so the
    labels are few enough to send to every task; null labels are left out.
    """
    some = labels.where("quality is not null").select("doc_id", "quality")
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "quality").toArrow()
    texts = pa.concat_arrays(rows.column("text").chunks) if rows.num_rows else pa.array([], pa.string())
    return fit(texts, rows.column("quality").to_numpy().astype(float))


def score(text: Column | str, machine: Machine) -> Column:
    """Column of the probability that a text is good; null and empty texts are scored alike."""
    small = Machine(machine.bias, machine.weights.astype(np.float32), machine.vectors.astype(np.float32))

    def probability(texts: pa.Array) -> pa.Array:
        raw = [np.zeros(0)]
        for _, data, offsets in slices(*utf8(texts)):
            index, value, first = features(data, offsets)
            raw.append(small.raw(index, value.astype(np.float32), first[:-1])[0].astype(np.float64))
        return pa.array(1 / (1 + np.exp(-np.concatenate(raw))))

    return F.arrow_udf(probability, "double")(text)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents that are not held out.

    Returns doc_id, held_out, score and predicted (1 from a score of GOOD_FROM).
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out())
    machine = learn_quality(documents, labels)
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text", machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
