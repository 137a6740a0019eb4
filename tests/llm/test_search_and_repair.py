"""Exact search, hard negatives and chat repair against brute force on small rows made up for the tests."""

import heapq
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulmark.llm import blocks, chat_repair, exact_search, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank string, number string"


@pytest.fixture(scope="module")
def vectors():
    """Rows with ties, copies, short and long vectors, and some that cannot be compared."""
    draw = random.Random(5)
    rows = [[round(draw.gauss(0, 0.3), 1) for _ in range(11)] for _ in range(90)]
    rows += [rows[0], rows[0], rows[4][:3], [0.0] * 11, [], [*rows[7], 1.5, -2.0]]
    odd = [None, [None, *rows[1][1:]], [math.nan] * 11, [math.inf, *rows[1][1:]]]
    return [(i, v, i % 3) for i, v in enumerate([*rows, *odd])] + [(500, rows[2], None)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*row, "s", "r", "n") for row in vectors], SCHEMA).repartition(3)


def whole(rows, scale):
    fine = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(scale * x) for x in v], k) for i, v, k in fine]


def ranked(anchor, rows):
    """All other rows as (score, id, label), best first."""
    scored = [(sum(a * b for a, b in zip(anchor[1], v, strict=False)), i, k) for i, v, k in rows if i != anchor[0]]
    return sorted(scored, key=lambda x: (-x[0], x[1]))


def small_blocks(monkeypatch, module, *names):
    for name in names:
        monkeypatch.setattr(module, name, 7)


def test_top_matches_equal_brute_force(table, vectors, monkeypatch):
    rows = whole(vectors, 10)
    want = {(q[0], n, i, s) for q in rows if q[0] % 4 == 0 for n, (s, i, _) in enumerate(ranked(q, rows)[:6], 1)}
    terms = table.select("*", exact_search.sparse_terms(F.col("embedding"), 10).alias("terms"))

    def found():
        rows = exact_search.top_matches(terms.where("vec_id % 4 = 0"), terms, 6, id="vec_id").collect()
        assert len(rows) == len(want)
        return {tuple(r) for r in rows}

    assert found() == want
    small_blocks(monkeypatch, exact_search, "QUERY_BLOCK", "ROW_BLOCK", "TOGETHER")
    assert found() == want


def test_search_with_few_or_no_rows(spark):
    schema = "id long, terms array<struct<term:bigint,weight:bigint>>"
    rows = spark.createDataFrame([(1, [(5, 2), (5, 1)]), (1, [(5, 2), (5, 1)]), (2, [(5, 4)]), (3, []), (None, [(5, 9)]), (4, None)], schema)
    found = sorted(tuple(r) for r in exact_search.top_matches(rows.where("id = 2"), rows, 9).collect())
    assert found == [(2, 1, 1, 12), (2, 2, 1, 12), (2, 3, 3, 0)]  # terms of a row add up, and copies count
    assert exact_search.top_matches(rows.limit(0), rows, 9).count() == 0
    assert exact_search.top_matches(rows, rows.limit(0), 9).count() == 0


def test_hard_negatives_equal_brute_force(table, vectors, monkeypatch):
    rows, want = whole([r for r in vectors if r[2] is not None], 16), set()
    for anchor in rows[::4]:
        others = ranked(anchor, rows)
        for top, positive, _ in [x for x in others if x[2] == anchor[2]][:3]:
            near = [x for x in others if x[2] != anchor[2] and 60 * top <= 100 * x[0] <= 100 * top][:4]
            want |= {(anchor[0], positive, n, i, top, s) for n, (s, i, _) in enumerate(near, 1)}
    anchors = table.where(F.col("vec_id").isin([r[0] for r in rows[::4]]))

    def found():
        rows = hard_negatives.hard_negatives(anchors, table, scale=16, positives=3, negatives=4, least=60).collect()
        assert len(rows) == len(want)
        return {tuple(r) for r in rows}

    assert len(want) > 50 and found() == want
    small_blocks(monkeypatch, hard_negatives, "ANCHOR_BLOCK", "ROW_BLOCK", "TOGETHER")
    assert found() == want
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_looked_up_scores_are_inner_products():
    draw = np.random.default_rng(1)
    for low, high in ((0, 1), (-1, 1), (0, 9), (-300, 2), (-(2**30), 2**30)):
        rows, anchors = draw.integers(low, high, (20, 24)), draw.integers(-9, 9, (3, 24))
        found = hard_negatives.scores(hard_negatives.subset_sums(anchors, np.int64), hard_negatives.bit_planes(rows))
        assert (found == rows @ anchors.T).all()


def test_partition_selection_takes_first_places_of_equal_scores():
    assert sorted(blocks.highest(np.array([3, 1, 3, 2, 3]), 2)) == [0, 2]
    assert sorted(blocks.highest(np.array([1, 9, 1, 1]), 3)) == [0, 1, 2]
    with pytest.raises(OverflowError):
        blocks.smallest_kind(2**63)


def cheapest_by_search(roles, found, costs):
    """Shortest path over whole audits, which are compared as texts."""
    follows, queue, done = {"": "su", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(queue)
        if at == len(roles) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in follows[last]:
            stays = costs.truncated * (found[at : at + 1] == ["truncated"])
            if role != "s":
                heapq.heappush(queue, (cost + costs.insert, audit + "I", at, role))
            if at < len(roles) and found[at] not in ("blank", "duplicate"):
                if roles[at] == role:
                    heapq.heappush(queue, (cost + stays, audit + "K", at + 1, role))
                if role != "s":
                    heapq.heappush(queue, (cost + stays + costs.rerole, audit + "R", at + 1, role))
        if at < len(roles):
            heapq.heappush(queue, (cost + costs.delete, audit + "D", at + 1, last))


@pytest.mark.parametrize("costs", [chat_repair.Costs(), chat_repair.Costs(2, 3, 1, 1), chat_repair.Costs(1, 1, 1, 1), chat_repair.Costs(9, 9, 2, 0)])
def test_audits_are_the_cheapest_and_first(costs):
    draw = random.Random(7)
    cases = [list(roles) for n in range(5) for roles in itertools.product("sua", repeat=n)]
    cases += [draw.choices(["s", "u", "a", "x", ""], k=draw.randint(5, 9)) for _ in range(150)]
    for roles in cases:
        found = draw.choices(["", "", "", "truncated", "blank", "duplicate"], k=len(roles))
        assert chat_repair.cheapest_audit(roles, found, costs) == cheapest_by_search(roles, found, costs), (roles, found)


def test_conversations_are_repaired(spark):
    turns = [  # made-up damaged chats
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hello!"), (1, 5, "assistant", "cut o"),
        (2, 0, "user", "A?"), (2, 0, "user", "A?"), (2, None, "assistant", None), (2, 3, "assistant", "B.\n"),
        (3, 1, None, "x."),
        (None, 1, "user", "Q?"), (None, 2, "user", "R."),
    ]
    rows = spark.createDataFrame([(*t, "g", "c") for t in turns], "conv_id long, turn long, role string, text string, gaps string, cost string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in chat_repair.repair_conversations(rows, ids).collect()}
    assert found == {
        1: (2, 0, 0, 1, 1, 3, "KKRD", [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]),
        2: (2, 1, 1, 0, 1, 4, "DKDK", [("user", "A?"), ("assistant", "B.\n")]),
        3: (0, 0, 0, 0, 0, 2, "D", []),
        None: (0, 0, 0, 0, 1, 1, "KR", [("user", "Q?"), ("assistant", "R.")]),
        9: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert chat_repair.repair_conversations(rows.limit(0)).count() == 0
    digests = chat_repair.with_digests(chat_repair.repair_conversations(rows, ids)).where("conv_id = 9").first()
    assert digests.repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_long_conversation():
    turns = [(("user", "assistant")[i % 2], f"{i}.") for i in range(4000)]
    done = chat_repair.repair(list(range(4000)), turns)
    assert (done.cost, done.audit, done.turns) == (0, "K" * 4000, turns)
