"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language, most frequent first.  A text
is given the language whose profile is nearest to the text's own list, by the out-of-place
distance: the sum, over the text's n-grams, of how many places each is away from its place in
the profile (the profile's length if it is missing there).

N-grams are runs of one to three UTF-8 bytes within a word; anything but a letter separates
words, and ASCII letters count in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.llm.pool import for_a_task
from ridemart.llm.words import count_values, slices, utf8
from ridemart.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 400
MAX_GRAM = 3

# Bytes as n-gram symbols: 0 separates words.
_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[128:] = np.arange(128, 256)
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SYMBOL[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _grams(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, shift: int) -> np.ndarray:
    """One value per n-gram, equal for equal n-grams of equal owners: owner << shift | n-gram.

    ``owner`` gives a small number per text.  N-grams of two or three symbols may begin or end
    with a separator, which marks the start or end of a word.
    """
    n = len(data)
    padded = np.zeros(n + 2 * (len(offsets) - 1) + 2, np.uint64)
    sizes = np.diff(offsets)
    shifted = np.repeat(np.arange(len(sizes)) * 2 + 1, sizes) + np.arange(n)
    padded[shifted] = _SYMBOL[data]
    owners = np.zeros(len(padded), np.uint64)
    owners[1 : 1 + n + 2 * len(sizes)] = np.repeat(owner.astype(np.uint64), sizes + 2)
    owners <<= np.uint64(shift)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    one = (owners[1:-1] | b)[b > 0]
    two = (owners[1:-1] | np.uint64(1 << 24) | a << np.uint64(8) | b)[(a | b) > 0]
    three = (owners[1:-1] | np.uint64(2 << 24) | a << np.uint64(16) | b << np.uint64(8) | c)[b > 0]
    return np.concatenate([one, two, three])


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("lang").dictionary_encode()
        codes = labels.indices.to_numpy(zero_copy_only=False)
        data, offsets = utf8(batch.column("text"))
        found = [count_values(_grams(d, o, codes[i : i + len(o) - 1], 26)) for i, d, o in slices(data, offsets)]
        values = np.concatenate([v for v, _ in found]) if found else np.zeros(0, np.uint64)
        counts = np.concatenate([c for _, c in found]) if found else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                labels.dictionary.take(pa.array((values >> np.uint64(26)).astype(np.int64))).cast(pa.string()),
                pa.array((values & np.uint64((1 << 26) - 1)).astype(np.int64)),
                pa.array(counts.astype(np.int64)),
            ],
            ["lang", "gram", "n"],
        )


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, from columns ``lang`` and ``text``.

    N-grams are counted over all rows; rows without a language or text are left out.  Equally
    frequent n-grams are ordered by their bytes.  Only the finished profiles reach the driver.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.agg(F.sum("n").alias("n")).select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(text: Column | str, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """Column struct(lang, score) of a text column's language.

    ``lang`` is the nearest profile's language (the first by name on equal distance), or
    ``und`` for a null text, a text without a letter, or no profiles; ``score`` is one less the
    distance as a part of the greatest possible distance, 0 for ``und``.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(p, np.int64) for p in profiles.values()] or [np.zeros(0, np.int64)]))
    places = np.full((len(known) + 1, len(names)), size, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def nearest(texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), -1)
        score, latin = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        data, offsets = utf8(texts)
        for i, d, o in slices(data, offsets) if names else ():
            docs = len(o) - 1
            values, counts = count_values(_grams(d, o, np.arange(docs), 26))
            owner, gram = values >> np.uint64(26), values & np.uint64((1 << 26) - 1)
            # A slice of several texts is short, so counts take 26 bits at most; a long text is alone in its
            # slice, and its owner is 0.  Texts keep their places in order.
            fewer = (counts.max(initial=0) - counts).astype(np.uint64)
            ranked = np.sort(owner << np.uint64(52) | fewer << np.uint64(26) | gram)
            owner = owner.astype(np.int64)
            place = np.arange(len(ranked)) - np.searchsorted(owner, np.arange(docs))[owner]
            top = place < size
            owner, place = owner[top], place[top]
            gram = (ranked[top] & np.uint64((1 << 26) - 1)).astype(np.int64)
            at = np.searchsorted(known, gram)
            at[known[np.minimum(at, len(known) - 1)] != gram] = len(known)
            most = np.bincount(owner, minlength=docs) * float(size)
            apart = np.stack(
                [np.bincount(owner, np.abs(places[at, k] - place), minlength=docs) for k in range(len(names))]
            )
            nearest_one = apart.argmin(0)
            some = most > 0
            best[i : i + docs] = np.where(some, nearest_one, -1)
            score[i : i + docs] = np.where(some, 1 - apart.min(0) / np.maximum(most, 1), 0)
            letters = np.flatnonzero((_SYMBOL[d] > 0) & (d < 128))
            latin[i : i + docs] = np.diff(np.searchsorted(letters, o))
        for i in np.flatnonzero((latin == 0) & (best >= 0)):  # perhaps only signs and digits beyond ASCII
            if not any(c.isalpha() for c in texts[int(i)].as_py()):
                best[i], score[i] = -1, 0
        lang = pa.array([*names, UNKNOWN]).take(pa.array(np.where(best < 0, len(names), best)))
        return pa.StructArray.from_arrays([lang, pa.array(score)], ["lang", "score"])

    return F.arrow_udf(for_a_task(nearest), "lang string, score double")(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with profiles learnt from the documents not held out.

    Returns doc_id, held_out, lang_pred and score.
    """
    documents = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
