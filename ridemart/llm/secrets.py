"""Finding credentials in texts: fixed patterns, and formats inferred from what those find.

The fixed patterns are value assignments (``password = ...``), access key ids and long hexadecimal
strings.  From a bounded sample of the values found in the whole corpus, one probabilistic
automaton per kind is inferred: the values form a prefix tree, and states whose continuations
are statistically compatible are merged.  Every other long token that mixes letters and digits is
then scored by its likelihood under each automaton, and counts as a secret if it fits a format as
well as the labelled values do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.graphs import cut
from ridemart.sources.tables import read_table

# Fixed patterns by kind, each with the group that holds the value and that value's least length.
PATTERNS = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", re.ASCII, 0, 16),
    "hex": (r"[0-9a-f]+", re.ASCII, 0, 32),
}
# Tokens that may be secrets of an inferred format.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
FORMAT = "format"
# Labelled values per kind that a format is inferred from; all values are used where there are fewer.
SAMPLE_VALUES = 1000
# Significance of the test that keeps two states apart.
ALPHA = 0.05
# Share of the labelled values that may fit their own format worse than an accepted token.
STRICTNESS = 0.05
REPLACEMENT = "[secret]"

SPAN_SCHEMA = "array<struct<kind:string,start:long,end:long,value:long>>"


@dataclass
class Automaton:
    """A probabilistic automaton: per state, how often it was reached, ended in, and left by a character."""

    reached: list[int]
    ended: list[int]
    left: list[dict[str, int]]
    next: list[dict[str, int]]
    least: float = -math.inf

    def fit(self, value: str) -> float:
        """Mean log-likelihood of a value's characters and its end; unseen steps count as half a sighting."""
        state, total = 0, 0.0
        for c in value:
            total += math.log((self.left[state].get(c, 0) or 0.5) / (self.reached[state] + 1))
            state = self.next[state].get(c, state)
        total += math.log((self.ended[state] or 0.5) / (self.reached[state] + 1))
        return total / (len(value) + 1)


def infer_format(values: Iterable[str]) -> Automaton:
    """Merge compatible states of the values' prefix tree, nearest the root first."""
    a = Automaton([0], [0], [{}], [{}])
    values = sorted(values)
    for value in values:
        state = 0
        a.reached[0] += 1
        for c in value:
            a.left[state][c] = a.left[state].get(c, 0) + 1
            if c not in a.next[state]:
                a.next[state][c] = len(a.reached)
                for part in (a.reached, a.ended):
                    part.append(0)
                a.left.append({})
                a.next.append({})
            state = a.next[state][c]
            a.reached[state] += 1
        a.ended[state] += 1
    bound = math.sqrt(0.5 * math.log(2 / ALPHA))

    def compatible(x: int, y: int) -> bool:
        todo = [(x, y)]
        while todo:
            x, y = todo.pop()
            n, m = a.reached[x], a.reached[y]
            apart = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if apart >= 1:  # too few sightings here, and fewer still further on
                continue
            if abs(a.ended[x] / n - a.ended[y] / m) > apart:
                return False
            for c in a.left[x].keys() | a.left[y].keys():
                if abs(a.left[x].get(c, 0) / n - a.left[y].get(c, 0) / m) > apart:
                    return False
                if c in a.next[x] and c in a.next[y]:
                    todo.append((a.next[x][c], a.next[y][c]))
        return True

    def fold(x: int, y: int) -> None:
        """Add the tree below y to x."""
        todo = [(x, y)]
        while todo:
            x, y = todo.pop()
            a.reached[x] += a.reached[y]
            a.ended[x] += a.ended[y]
            for c, n in a.left[y].items():
                a.left[x][c] = a.left[x].get(c, 0) + n
                if c in a.next[x]:
                    todo.append((a.next[x][c], a.next[y][c]))
                else:
                    a.next[x][c] = a.next[y][c]

    kept = [0]
    settled = {0}
    for state in kept:
        for c in sorted(a.next[state]):
            new = a.next[state][c]
            if new in settled:
                continue
            match = next((k for k in kept if compatible(k, new)), None)
            if match is None:
                kept.append(new)
                settled.add(new)
            else:
                a.next[state][c] = match
                fold(match, new)
    fits = sorted(a.fit(v) for v in values)
    a.least = fits[int(len(fits) * STRICTNESS)] if fits else math.inf
    return a


def _fixed(text: str) -> list[tuple[int, int, str, int, str]]:
    """(start, order of kind, kind, end, value's start, value) of each match of a fixed pattern."""
    found = []
    for k, (kind, (_, _, group, least)) in enumerate(PATTERNS.items()):
        if (kind == "assign" and ":" not in text and "=" not in text) or (kind == "access" and "AKIA" not in text):
            continue
        for m in _COMPILED[kind].finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), k, kind, m.end(), m.start(group), m[group]))
    return sorted(found)


_COMPILED = {kind: re.compile(pattern, flags) for kind, (pattern, flags, _, _) in PATTERNS.items()}
# The same matches as those of [0-9a-f]+ that are long enough, found without listing the short ones.
_COMPILED["hex"] = re.compile(r"[0-9a-f]{32,}", re.ASCII)
_CANDIDATE = re.compile(CANDIDATE, re.ASCII)


def labelled_values(text: Column | str) -> Column:
    """Column of the values that the fixed patterns find: array<struct<kind, value>>."""

    def values(texts: pa.Array) -> pa.Array:
        found = [[{"kind": f[2], "value": f[5]} for f in _fixed(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    return F.arrow_udf(values, "array<struct<kind:string,value:string>>")(text)


def learn_formats(documents: DataFrame, sample: int = SAMPLE_VALUES) -> dict[str, Automaton]:
    """Infer a format per kind from up to ``sample`` distinct values of it in all of ``documents``.

    Where there are more, those with the least hashes are taken.
    """
    values = documents.select(F.explode(labelled_values("text")).alias("v")).select("v.*")
    values = cut(values.distinct())
    formats = {}
    for kind in PATTERNS:
        top = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample).collect()
        if top:
            formats[kind] = infer_format(r["value"] for r in top)
    return formats


def find_secrets(text: Column | str, formats: dict[str, Automaton]) -> Column:
    """Column of the secrets in a text: array<struct<kind, start, end, value>>.

    Places count code points; ``end`` is exclusive and ``value`` is where the secret part starts.
    These are the matches of fixed patterns, and tokens that fit an inferred format and touch no such
    match; all in order of start, then of kind.  A null or empty text has none.
    """

    def secrets(text: str) -> list[dict]:
        found = _fixed(text)
        spans = [{"kind": f[2], "start": f[0], "end": f[3], "value": f[4]} for f in found]
        passed, reach = 0, 0  # matches that start before the token's end, and the furthest end of these
        for m in _CANDIDATE.finditer(text):
            token, (a, b) = m[0], m.span()
            while passed < len(found) and found[passed][0] < b:
                reach = max(reach, found[passed][3])
                passed += 1
            if token.isalpha() or not any(c.isdigit() for c in token) or not any(c.isalpha() for c in token):
                continue
            if a < reach:
                continue
            if any(x.fit(token) >= x.least for x in formats.values()):
                spans.append({"kind": FORMAT, "start": a, "end": b, "value": a})
        return sorted(spans, key=lambda s: s["start"])  # stable: kinds keep their order

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())])
    return F.arrow_udf(
        lambda texts: pa.array([secrets(t.as_py() or "") for t in texts], pa.list_(span)), SPAN_SCHEMA
    )(text)


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with each secret value replaced by REPLACEMENT; a null text stays null."""
    text, spans = (F.col(x) if isinstance(x, str) else x for x in (text, spans))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), (s["value"] - state["at"]).cast("int"))
        cut_out = F.concat(state["done"], before, F.lit(REPLACEMENT))
        grown = F.when(s["value"] >= state["at"], cut_out).otherwise(state["done"])
        return F.struct(grown.alias("done"), F.greatest(state["at"], s["end"]).alias("at"))

    ordered = F.array_sort(spans, lambda x, y: (x["value"] - y["value"]).cast("int"))
    rest = lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)


def secret_scan(documents: DataFrame) -> DataFrame:
    """Secrets of every document (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the fixed patterns' spans, written
    kind:start:end and joined by commas), spans (all spans, written likewise) and n_format.
    """
    found = documents.select("doc_id", find_secrets("text", learn_formats(documents)).alias("s"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(written(F.filter("s", lambda s: s["kind"] != FORMAT)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("s")).alias("spans"),
        count(FORMAT).alias("n_format"),
    )


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document of ``documents``."""
    return secret_scan(read_table(spark, data_dir, "documents"))
