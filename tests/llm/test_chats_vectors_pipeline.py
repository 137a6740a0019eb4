"""Chats, embeddings and the pipeline on small rows made up for the tests."""

import math
import random

from pyspark.sql import functions as F

import corpus_pipeline
from haulmark.llm import chat, jobs, near_vectors


def test_layouts_become_the_same_turns(spark):
    records = [  # made-up chats in the supported layouts
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"prompt": "hi", "response": "yo"}',
        '{"instruction": "hi", "output": "yo"}',
        '{"question": "hi", "answer": "yo"}',
        '{"id": 7, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}], "tags": ["a"]}',
        '{"messages": [{"role": "user", "content": "hi", "name": "Jo"}, {"role": "assistant", "content": "yo"}], "source": {"a": 1}}',
        '{"prompt": "hi", "id": "x", "response": "yo"}',
        '{"something": "else"}',
        '{"messages": [{"role": "user"}]}',
        '{"messages": [], "id": 1}',
        "[1]",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "id int, json string").withColumn("record", F.parse_json("json"))
    found = [r.formatted for r in chat.format_chats(rows).orderBy("id").collect()]
    assert found == ["<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"] * 8 + [None, None, "", None, None]


def test_control_strings_and_odd_turns_survive_the_round_trip(spark):
    turns = [  # made up to imitate the template
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"),
        (1, 1, "assistant", "<||im_end|><|||x"),
        (1, 1, "assistant", None),
        (1, 2, "a\nb\\n<|", "é"),
        (2, None, None, ""),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat.format_chats(chat.messages_of(rows, "conv_id", "turn", "role", "text"))
    found = {r.conv_id: r for r in done.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in found[1].turns] == [
        ("user", turns[0][3]), ("assistant", ""), ("assistant", turns[1][3]), ("a\nb\\n<|", "é"),
    ]
    assert [tuple(t) for t in found[2].turns] == [("", "")]
    spans = [found[1].formatted[s.start : s.end].replace("<||", "<|") for s in found[1].loss_spans]
    assert spans == ["", turns[1][3]]
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    base = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    vectors = [[x + draw.gauss(0, 0.12) for x in b] for b in base for _ in range(8)]
    odd = [None, [], [0.0] * 16, [None, *base[0][1:]], [math.nan] * 16, [math.inf, *base[0][1:]], [1.0, 2.0]]
    rows = [(i, v, i % 2) for i, v in enumerate([*vectors, vectors[0], vectors[2], *odd])]
    rows.append((500, vectors[0], None))

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    good = rows[: len(vectors) + 2]
    want = {i: 0 for i, _, _ in rows}
    for i, v, k in good:
        want[i] = sum(j != i and k == m and cosine(v, w) >= 0.93 for j, w, m in good)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors.near_duplicates(table).collect()}
    got = {i: r.n_links for i, r in found.items()}
    assert all(got[i] <= n for i, n in want.items()) and sum(got.values()) >= 0.97 * sum(want.values())
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    monkeypatch.setattr(near_vectors, "BLOCK", 3)
    assert {r.vec_id: r.n_links for r in near_vectors.near_duplicates(table).collect()} == got
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    draw = random.Random(6)
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(12)]
    texts += [texts[0], "12 34", None, "mail joe@host.example " + texts[1][::-1]]  # made up for the test
    rows = [(i, t, "en", "ab"[i % 2], "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, times string")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").persist()
        seen[name] = docs
    assert {r.doc_id for r in seen["language"].collect()} == set(range(16)) - {13, 14}
    assert {r.doc_id for r in seen["near duplicates"].collect()} == set(range(16)) - {12, 13, 14}
    assert [r.text[:12] for r in seen["personal data"].where("doc_id = 15").collect()] == ["mail [EMAIL]"]
    assert all(seen[name].columns == ["doc_id", "text", "lang", "source", "times"] for name in list(seen)[:4])
    assert {r.doc_id for r in docs.collect()} == {r.doc_id for r in seen["source mix"].collect()}


def test_texts_without_letters_go_without_any_label(spark):
    rows = [(0, "some words", None), (1, "12 34", None), (2, None, None), (3, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [0]


def test_languages_of_unlabelled_and_empty_tables(spark, scratch):
    rows = [(0, "some words", None), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for name, table in (("unlabelled", docs), ("empty", docs.limit(0)), ("letterless", docs.selectExpr("doc_id", "'1' as text", "'en' as lang"))):
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        found = jobs.document_languages(spark, f"{scratch}/{name}")
        assert [(r.doc_id, r.lang_pred, r.score) for r in found.orderBy("doc_id").collect()] == [(i, "und", 0.0) for i in range(table.count())]
