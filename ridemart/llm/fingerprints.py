"""Document fingerprints by Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest run of symbols that has not
been a phrase before.  Texts that share passages share phrases, as they would share dictionary
entries.  The phrase set is hashed, and the least hashes make up the fingerprint, from which the
share of common phrases of two texts (their Jaccard similarity) is estimated.

A symbol is a word with its punctuation; a run without spaces of over LONG_WORD characters is
parsed by character, as in scripts without spaces.  White space itself does not count.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashes in a fingerprint, and hexadecimal digits of each.
SIZE = 64
DIGITS = 8
LONG_WORD = 60


def phrases(text: str) -> set[str]:
    """The phrases of a text; a last phrase that is cut short repeats an earlier one."""
    found: set[str] = set()
    phrase = ""
    for word in text.split():
        for symbol in (word,) if len(word) <= LONG_WORD else word:
            phrase = f"{phrase} {symbol}" if phrase else symbol
            if phrase not in found:
                found.add(phrase)
                phrase = ""
    return found


def _fingerprint(text: str) -> str:
    least = sorted({xxhash.xxh64_intdigest(p) >> 32 for p in phrases(text)})[:SIZE]
    return "".join(f"{h:0{DIGITS}x}" for h in least)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column; empty for null texts and texts of white space alone."""
    return F.arrow_udf(lambda texts: pa.array([_fingerprint(t.as_py() or "") for t in texts], pa.string()), "string")(text)


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    x, y = ({s[i : i + DIGITS] for i in range(0, len(s), DIGITS)} for s in (a, b))
    least = sorted(x | y)[:SIZE]
    return sum(h in x and h in y for h in least) / len(least)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, from 0 to 1.

    Equal fingerprints give 1, the empty one and any other 0; null fingerprints read as empty.
    """

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_likeness(x.as_py() or "", y.as_py() or "") for x, y in zip(a, b)], pa.float64())

    return F.arrow_udf(compare, "double")(left, right)
