"""Repair of conversations: the cheapest edits that make roles alternate and drop faulty turns.

A turn has at most one fault: it is blank, repeats an earlier turn of its conversation, or breaks off
before the end of a sentence.  Turns are kept, given another role or deleted, and empty turns can
be inserted, until the roles read: at most one system turn, then user and assistant in turn,
ending with an assistant.  Each edit has a price.

The edits form a lattice whose nodes are (turns done, role of the last turn kept).  It is searched
from both ends at once.  When the two searches have met, they go on until no other meeting can be
as cheap; of all the cheapest edits, those whose initials come first in ASCII order are taken.
"""

from __future__ import annotations

import functools
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edits by initial, with their prices; a turn that breaks off costs BROKEN_OFF more unless deleted.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
BROKEN_OFF = 5

WHITE = " \t\n\v\f\r"
# What has been kept so far: nothing, or a last turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
FOLLOWING = {START: [SYSTEM, USER], SYSTEM: [USER], USER: [ASSISTANT], ASSISTANT: [USER]}
FINISHED = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}

FINE, TRUNCATED, BLANK, DUPLICATE = range(4)

TURNS = "array<struct<turn: long, role: string, text: string>>"
REPAIRED = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)


def find_faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each turn (role, text), in the order blank, duplicate, truncated."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(WHITE)
        if not said:
            faults.append(BLANK)
        elif turn in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(FINE if said[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


@functools.cache
def _edges(initial: str, fault: int) -> tuple[list, list]:
    """Edits of one turn by the state before it, and by the state after it: (edit, price, other state)."""
    leaving, entering = [[] for _ in ROLES], [[] for _ in ROLES]
    for state, following in FOLLOWING.items():
        edits = [(DELETE, PRICE[DELETE], state)]
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        for role in following if fault in (FINE, TRUNCATED) else []:
            if initial == ROLES[role][0]:
                edits.append((KEEP, PRICE[KEEP] + extra, role))
            elif role != SYSTEM:
                edits.append((REROLE, PRICE[REROLE] + extra, role))
        leaving[state] = edits
        for edit, price, after in edits:
            entering[after].append((edit, price, state))
    return leaving, entering


_INSERTS = [(state, role) for state, following in FOLLOWING.items() for role in following if role != SYSTEM]


@functools.lru_cache(maxsize=4096)
def cheapest_edits(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Price and initials of the best edits for turns given as (initial of the role, fault)."""

    def leaving(node: int) -> list[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        out = [(INSERT, PRICE[INSERT], at * 4 + role) for before, role in _INSERTS if before == state]
        if at < len(turns):
            out += [(edit, price, at * 4 + 4 + after) for edit, price, after in _edges(*turns[at])[0][state]]
        return out

    def entering(node: int) -> list[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        out = [(INSERT, PRICE[INSERT], at * 4 + before) for before, role in _INSERTS if role == state]
        if at:
            out += [(edit, price, at * 4 - 4 + before) for edit, price, before in _edges(*turns[at - 1])[1][state]]
        return out

    ends = [len(turns) * 4 + state for state in FINISHED]
    spent, rest = {START: 0}, dict.fromkeys(ends, 0)
    forward, backward = [(0, START)], [(0, end) for end in ends]
    best = float("inf")
    while forward and backward and forward[0][0] + backward[0][0] <= best:
        ahead = forward[0][0] <= backward[0][0]
        heap, mine, other, edges = (forward, spent, rest, leaving) if ahead else (backward, rest, spent, entering)
        cost, node = heappop(heap)
        if cost > mine[node]:
            continue
        best = min(best, cost + other.get(node, best))
        for _, price, near in edges(node):
            if cost + price < mine.get(near, float("inf")):
                mine[near] = cost + price
                best = min(best, cost + price + other.get(near, best))
                heappush(heap, (cost + price, near))

    # Every cheapest way leads through a node where both searches met.  Walk back from all of them to
    # learn what is left to pay on these ways, then take the first edit in ASCII order at each node.
    crossings = [node for node, cost in spent.items() if cost + rest.get(node, best + 1) == best]
    while crossings:
        node = crossings.pop()
        for _, price, before in entering(node):
            if spent.get(before, best + 1) + price == spent[node] and rest.get(before) != best - spent[before]:
                rest[before] = best - spent[before]
                crossings.append(before)
    audit, node = [], START
    while node not in ends or rest[node]:
        edit, _, node = min(e for e in leaving(node) if rest.get(e[2], best + 1) + e[1] == rest[node])
        audit.append(edit)
    return best, "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits with these initials."""
    given, out, initial = iter(turns), [], ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(given)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[ASSISTANT if initial == "u" else USER]
        out.append((role, text))
        initial = role[:1]
    return out


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    faults, initials = find_faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(tuple(zip(initials, faults)))
    known = {x for x in numbers if x is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair(turns: Column | str) -> Column:
    """Faults and repair of a column of conversations (TURNS, in order), as a struct of REPAIRED.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal`` pairs of
    neighbours whose roles may not follow each other, and ``audit`` has the edits' initials.  A null
    role or text counts as empty, and so does a null conversation; an empty one needs no edits.
    """

    def repaired(conversations: pa.Array) -> pa.Array:
        rows = [conversation or [] for conversation in conversations.to_pylist()]
        out = [_repair([t["turn"] for t in r], [(t["role"] or "", t["text"] or "") for t in r]) for r in rows]
        said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        counts = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        return pa.array(out, pa.struct([*counts, ("audit", pa.string()), ("turns", said)]))

    return F.arrow_udf(repaired, REPAIRED)(F.col(turns).cast(TURNS) if isinstance(turns, str) else turns.cast(TURNS))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation repaired: conv_id and the columns of REPAIRED.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put in
    order of their number, those without one first; equal numbers are ordered by role and text.  A
    conversation is one training text, so a task holds it whole.
    """
    turn = F.struct("turn", "role", "text")
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", repair("turns").alias("repaired")).select("conv_id", "repaired.*")
