"""Repair of damaged conversations by the cheapest edits.

Edits turn the roles of a conversation into an optional system turn followed
by pairs of user and assistant, or into nothing. They are the edges of a
graph whose nodes are the turns done so far and the last role kept. Every edge
weighs one whole number: the high digits are its cost, the low ones spell its
letters at their own place in the audit. So the least sum of weights is the
cheapest repair, and of equally cheap ones the one whose audit comes first in
ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Octal digits of the letters for delete, insert, keep and rerole, in ASCII order; zero fills up.
_DIGITS = str.maketrans("DIKR", "1234")
_LETTERS = str.maketrans("1234", "DIKR")

#: Roles, by initial, that may follow the last one kept. The first may also be a system turn.
_FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}

#: Insertions that can pay between two turns: a further one would only return to an earlier role.
_INSERTIONS = {"": ("", "u", "ua"), "s": ("", "u", "ua"), "u": ("", "a"), "a": ("", "u")}

#: Digits of a turn in the audit: two insertions and its own edit.
_PLACES = 3

_SPACES = " \t\n\v\f\r"


@dataclass(frozen=True)
class Costs:
    """What edits cost (more than nothing), and what a truncated turn costs that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@dataclass
class Repair:
    """Figures of a conversation as it was, and its repair."""

    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""
    turns: list[tuple[str, str]] = field(default_factory=list)


def first_faults(turns: list[tuple[str, str]]) -> list[str]:
    """``blank``, ``duplicate``, ``truncated`` or an empty string for every ``(role, text)``."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACES)
        if not text:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append("" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


@cache
def _spelled(letters: str) -> int:
    """Letters of a turn as octal digits, zeros after them."""
    return int(letters.translate(_DIGITS).ljust(_PLACES, "0"), 8)


def _edits(last: str, role: str, fault: str, costs: Costs) -> Iterator[tuple[int, str, str]]:
    """``(cost, letter, last role kept)`` of the edits that a turn allows."""
    yield costs.delete, "D", last
    if fault in ("blank", "duplicate"):
        return
    stays = costs.truncated if fault == "truncated" else 0
    if role == _FOLLOWS[last] or (role == "s" and not last):
        yield stays, "K", role
    yield stays + costs.rerole, "R", _FOLLOWS[last]


def cheapest_audit(roles: list[str], found: list[str], costs: Costs) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these role initials and faults."""
    digits = 3 * _PLACES * (len(roles) + 1)  # in bits; the last places are for insertions at the end
    best, place = {"": 0}, digits
    for number in range(len(roles) + 1):
        place -= 3 * _PLACES
        reached: dict[str, int] = {}
        for last, total in best.items():
            for added in _INSERTIONS[last]:
                now = added[-1:] or last
                if number < len(roles):
                    edits = _edits(now, roles[number], found[number], costs)
                else:
                    edits = [(0, "", now)] if now in ("", "a") else []
                for cost, letter, then in edits:
                    cost += costs.insert * len(added)
                    weight = total + (cost << digits) + (_spelled("I" * len(added) + letter) << place)
                    reached[then] = min(weight, reached.get(then, weight))
        best = reached
    least = min(best.values())
    return least >> digits, f"{least & ((1 << digits) - 1):o}".replace("0", "").translate(_LETTERS)


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns that an audit leaves; every new or changed role follows from the one before it."""
    result, left, last = [], iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        last = role[0] if letter == "K" else _FOLLOWS[last]
        result.append((role if letter == "K" else _NAMES[last], text))
    return result


def repair(numbers: list[int | None], turns: list[tuple[str, str]], costs: Costs = Costs()) -> Repair:
    """Faults and cheapest repair of one conversation, given its turn numbers and ``(role, text)`` in order."""
    known, roles, found = {n for n in numbers if n is not None}, [role[:1] for role, _ in turns], first_faults(turns)
    cost, audit = cheapest_audit(roles, found, costs)
    return Repair(
        gaps=max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        illegal=sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
        cost=cost,
        audit=audit,
        turns=edited(turns, audit),
    )


def _repaired(batches: Iterator[pa.RecordBatch], costs: Costs) -> Iterator[pa.RecordBatch]:
    """One row per conversation; the turns of a conversation follow each other, also from batch to batch."""
    fields = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    fields += [("audit", pa.string()), ("turns", pa.list_(turn))]

    def table(ids: list, id_type: pa.DataType, done: list[Repair]) -> pa.RecordBatch:
        columns = [pa.array([getattr(row, name) for row in done], kind) for name, kind in fields]
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *columns], ["id", *(name for name, _ in fields)])

    ids, done, numbers, turns, batch = [], [], [], [], None
    for batch in batches:
        for id, there, number, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not ids or id != ids[-1]:
                if ids:
                    done.append(repair(numbers, turns, costs))
                ids.append(id)
                numbers, turns = [], []
            if there:
                numbers.append(number)
                turns.append((role, text))
        if len(done) > 1:
            yield table(ids[:-1], batch.schema.field(0).type, done)
            ids, done = ids[-1:], []
    if ids:
        yield table(ids, batch.schema.field(0).type, [*done, repair(numbers, turns, costs)])


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: Costs = Costs(),
) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns ``id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    turns``: turn numbers missing between the first and the last; turns by
    their first fault (no word, same role and text as an earlier turn, last
    word without an end mark); neighbours whose roles may not follow each
    other; cost and letters of the edits; the repaired turns.

    Turns are taken by number, nulls first, then by role and text. A null role
    or text is empty, and repeated rows are turns of their own. Ids of
    ``conversations`` without any turn get zeros and no edits. One task
    handles a conversation whole, so it must fit in its memory.
    """
    columns = [F.col(turn).cast("bigint").alias("turn")]
    columns += [F.coalesce(F.col(name), F.lit("")).alias(new) for name, new in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(id).alias("id"), F.lit(True).alias("there"), *columns)
    if conversations is not None:
        named = conversations.select(F.col(id).alias("id")).distinct()
        rows = rows.unionByName(named.withColumn("there", F.lit(False)), allowMissingColumns=True)
    id_type = turns.schema[id].dataType.simpleString()
    return (
        rows.repartition("id")
        .sortWithinPartitions("id", "turn", "role", "text")
        .mapInArrow(
            partial(_repaired, costs=costs),
            f"id {id_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
            "cost bigint, audit string, turns array<struct<role:string,text:string>>",
        )
        .withColumnRenamed("id", id)
    )


def with_digests(repaired: DataFrame) -> DataFrame:
    """The turns of repaired conversations replaced by the SHA-256 of their lines ``role:text``."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
