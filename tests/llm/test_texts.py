"""Text operators against brute-force versions on small rows made up for the tests."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulmark.llm import language, licences, mixing, near_text, packing, perplexity, pii, token_spans, word_pairs

SCHEMA = "doc_id long, text string, lang string, source string, score string, node string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts(n=60, seed=1):
    """Invented texts with near copies, exact copies and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(n)]
    for base in texts[:15]:
        words = base.split(" ")
        for _ in range(3):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], None, "", " \n", "one", "one", "é é é\né é é\né é é", "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 5 == 0], ["a", "b", "c", None][i % 4], "s", "n") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = re.findall(WORD, text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_links_equal_all_pairs(docs):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    links, least = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    pairs = [(a, b) for (a, x), (b, y) in itertools.combinations(rows, 2) if x and len(x & y) / len(x | y or {1}) >= 0.8]
    for a, b in pairs:
        links[a] += 1
        links[b] += a != b
    for _ in rows:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    found = near_text.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (least[i], links[i]) for i in links}


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {(r.doc_id, r.class_id, r.n_links) for r in near_text.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_text, "BLOCK_TEXTS", 2)
    assert {(r.doc_id, r.class_id, r.n_links) for r in near_text.near_duplicates(docs).collect()} == whole


def test_one_text_of_each_class_stays(docs, empty):
    classes = {r.class_id for r in near_text.near_duplicates(docs).where("node is not null").collect()}
    kept = near_text.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where(F.col("text").rlike(WORD)).collect()]
    assert sorted(ids) == sorted(classes)
    assert near_text.without_near_duplicates(empty).count() == 0


def test_bands_reach_the_wanted_recall():
    bands, rows = near_text.choose_bands(0.8, 0.999)
    assert bands * rows <= near_text.MOST_HASHES and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_languages_are_told_apart_on_unseen_texts(spark):
    words = {"en": "the of and house water which there", "de": "der und nicht wasser haus welche ß über", "fr": "le et eau maison où été quelle"}
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(words[k].split(), k=30)), k) for i, k in enumerate(list(words) * 40)]
    texts = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34", "en")], "doc_id long, text string, lang string")
    model = language.train(texts.where("doc_id < 60"))
    assert model.families.classes == ["germanic", "romance"]
    found = language.identify(texts.withColumn("score", F.lit("old")), model).where("doc_id >= 60").collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1 for r in found)
    assert language.train(texts.limit(0)).members == {}


def test_personal_data_follows_the_plain_patterns(spark):
    model = pii.train(spark)
    texts = [  # made up for the test
        "a@b.c_d@e.f x@y",
        "1.2.3.4.5.6.7.8 999.1.1.1 0000255.1.1.1",
        "4111 1111 1111 1111 4111111111111111",
        "+1 (826) 555-4081 190.137.223.204",
        "é😀 joe.x@a-b.com, +++1 234 567 8901",
        "a" * 30_000 + "@",
        "1 " * 9000,
        "",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("base", F.lit(1))
    found = pii.find_pii(rows, model).select("text", *(pii.listed(F.col(c)).alias(c) for c in ("base", "spans"))).collect()
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    valid = {
        "email": lambda x: True,
        "ip": lambda x: all(int(p) <= 255 for p in x.split(".")),
        "phone": lambda x: 10 <= len(re.sub("[^0-9]", "", x)) <= 15,
    }
    for r in found:
        base = [x for x in r.base.split(",") if x and not x.startswith("card")]
        want = [(m.start(), k, m.end()) for k, p in patterns.items() if len(r.text or "") < 20_000 or k != "email" for m in re.finditer(p, r.text or "") if valid[k](m[0])]
        assert base == [f"{k}:{a}:{b}" for a, k, b in sorted(want)]
        assert set(r.base.split(",")) - {""} <= set(r.spans.split(","))
    redacted = [r.text for r in pii.redact(rows, model).collect()]
    assert redacted[2:4] == ["[CARD] [CARD]", "[PHONE] [IP]"] and redacted[6:] == texts[6:]


def test_plain_and_short_phone_numbers_are_judged(spark):
    texts = [  # made up for the test
        "call me at 212-555-0187 then",
        "my number is 212.555.0187",
        "order no. 212-555-0187",
        "call me at +49 22 33 44 then",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pii.train(spark)
    assert [r.text for r in pii.redact(rows, model).orderBy("doc_id").collect()][:3] == [
        "call me at [PHONE] then", "my number is [PHONE]", texts[2],
    ]
    judged = pii.PiiModel([], [], [])
    judged.accepts = lambda candidate: F.lit(True)
    assert [len(r.spans) for r in pii.find_pii(rows, judged).orderBy("doc_id").collect()] == [1, 1, 1, 1]


def test_quality_figures_equal_a_plain_count(docs, empty):
    rows = {r.doc_id: r for r in perplexity.judge(docs).collect()}
    for r in docs.collect():
        words = re.findall(WORD, r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(WORD, x)]
        got = rows[r.doc_id]
        assert (got.n_words, got.word_chars, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert got.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got.base_failed and got.kept)
    assert perplexity.judge(empty).count() == 0


def test_language_model_probabilities_sum_to_one(docs):
    table = 2.0 ** -perplexity.train(docs).bits().astype(float).reshape(-1, perplexity.SYMBOLS)
    assert abs(table.sum(axis=1) - 1).max() < 1e-3


def test_word_model_probabilities_sum_to_one():
    import numpy as np

    words = "a b a c a b b a d a b".split()
    for before in "abcd":
        # Counts as they are when the word comes once more; "new" is any word not seen yet.
        after = [b for a, b in itertools.pairwise(words) if a == before]
        pair = np.array([after.count(w) + 1 for w in ["a", "b", "c", "d", "new"]])
        word = np.array([words.count(w) + 1 for w in ["a", "b", "c", "d", "new"]])
        assert (2.0 ** -word_pairs.surprise(pair, len(after) + 1, word, len(words) + 1, 4)).sum() == pytest.approx(1)


@pytest.mark.parametrize("frequent", [1, 20, 1024])
def test_perplexity_equals_a_plain_count_of_word_pairs(docs, monkeypatch, frequent):
    monkeypatch.setattr(word_pairs, "SHARD_PAIRS", 1000)
    monkeypatch.setattr(word_pairs, "FREQUENT", frequent)
    texts = [(r.doc_id, ["", *re.findall(WORD, r.text or ""), ""]) for r in docs.collect()]
    pairs = Counter(pair for _, words in texts for pair in itertools.pairwise(words))
    words = Counter(word for _, text in texts for word in text[1:])
    size = words.total() + len(words)
    found = {r.doc_id: r.word_perplexity for r in perplexity.judge(docs).collect()}
    for i, text in texts:
        chances = [
            (pairs[a, b] - 1 + word_pairs.PRIOR * words[b] / size) / (words[a] - 1 + word_pairs.PRIOR) for a, b in itertools.pairwise(text)
        ]
        assert found[i] == pytest.approx(math.prod(c ** (-1 / len(chances)) for c in chances), rel=1e-4)


@pytest.mark.parametrize("most", [0, 5, 150])
def test_words_beyond_the_shared_vocabulary_keep_their_own_counts(docs, monkeypatch, most):
    monkeypatch.setattr(word_pairs, "MOST_WORDS", most)
    test_perplexity_equals_a_plain_count_of_word_pairs(docs, monkeypatch, 4)


def test_one_pair_in_half_of_a_corpus_stays_out_of_the_shards(spark):
    texts = ["ab cd " * 200 + f"w{i} x{i} y{i}" for i in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string").select("key", word_pairs._spaced(F.col("text")).alias("text"))
    known = word_pairs.vocabulary(rows)
    known.pairs = word_pairs.frequent_pairs(rows, spark.sparkContext.broadcast(known))
    assert known.pairs.max() == 50 * 200
    dealt = word_pairs._deal(rows.toArrow().to_batches(), spark.sparkContext.broadcast(known), 1)
    sent = [np.frombuffer(m["sizes"][0].as_py(), np.uint32).sum() for m in dealt if m["pairs"][0].is_valid]
    assert sum(sent) == 0


def test_characters_of_unspaced_scripts_are_words(spark):
    rows = spark.createDataFrame([("a读书b é",), ("ไทย",), (None,)], "text string")
    found = [r[0].split() for r in rows.select(word_pairs._spaced(F.col("text"))).collect()]
    assert found == [["a", "读", "书", "b", "é"], list("ไทย"), []]


def test_shuffled_words_have_a_higher_perplexity(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[(start + k) % 200] for k in range(80)) for start in range(0, 200, 2)]
    shuffled = texts[0].split()
    draw.shuffle(shuffled)
    rows = [(i, text, "en") for i, text in enumerate([*texts, " ".join(shuffled)])]
    found = {r.doc_id: r for r in perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not found[100].kept and found[100].word_perplexity > found[100].word_high
    assert found[100].word_perplexity > 10 * max(found[i].word_perplexity for i in range(100))


def test_token_counts_of_parts_add_up_to_the_whole(docs):
    encoding, _ = token_spans.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_spans.RANKS_FILE))
    parts = F.array(F.col("text"), F.lit(None).cast("string"), F.lit("tail"))
    found = token_spans.part_tokens(docs, parts).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("rows"))
    times = {r.doc_id: r.rows // 3 for r in found.collect()}
    whole = {r.doc_id: len(encoding.encode_ordinary((r.text or "") + "tail")) * times[r.doc_id] for r in docs.collect()}
    assert {r.doc_id: r.n for r in found.collect()} == whole


def test_a_crossing_token_counts_where_most_of_it_lies():
    allocate = token_spans.allocate
    import numpy as np

    assert allocate(np.array([2, 6, 8]), np.array([3, 8])).tolist() == [1, 2]
    assert allocate(np.array([2, 6]), np.array([4, 4, 6])).tolist() == [2, 0, 0]


def test_licence_notices_are_found_and_confirmed(spark):
    rows = [  # made up for the test
        (1, "some words\nReleased under the MIT License.\nmore"),
        (2, "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3."),
        (3, "the driver must renew the license every year"),
        (4, None),
        (5, ""),
    ]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), licences.train(spark))
    assert {(r.doc_id, r.paragraph, r.family) for r in found.collect()} == {(1, 1, "mit"), (2, 0, "gpl")}


def test_wrapped_licence_texts_are_found(spark):
    mit = """Some project

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
"""
    rows = spark.createDataFrame([(1, mit), (2, bsd)], "doc_id long, text string")
    found = licences.scan(rows, licences.train(spark)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(1, 2, "mit"), (2, 0, "bsd")}


def plain_targets(sizes, weights, most):
    total, capped = sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(most * sizes[i] for i in capped)
        level = left / sum(weights[i] for i in free) if free else 0
        over = [i for i in free if level * weights[i] > most * sizes[i]]
        if not over:
            return [most * s if i in capped else level * weights[i] for i, s in enumerate(sizes)]
        capped.update(over)


def test_targets_equal_repeated_redistribution(spark):
    draw = random.Random(2)
    for _ in range(4):
        sizes = [draw.choice([0, 5, 50, 4000]) for _ in range(9)] + [draw.randint(1, 99)]
        rows = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
        found = {r.source: r.target for r in mixing.fill_targets(mixing.cycled_weights(rows)).collect()}
        want = plain_targets(sizes, [1 + i % 3 for i in range(10)], 3)
        assert [found[f"s{i}"] for i in range(10)] == pytest.approx(want)


def test_mix_repeats_whole_rows(docs, empty):
    taken = {r.doc_id: r.times for r in mixing.repetitions(docs).collect()}
    assert max(taken.values()) <= 3 and mixing.mix(docs).columns == docs.columns
    rows = mixing.mix(docs).groupBy("doc_id").count().collect()
    given = {r.doc_id: r["count"] for r in docs.groupBy("doc_id").count().collect()}
    assert {r.doc_id: r["count"] for r in rows} == {i: n * given[i] for i, n in taken.items() if n}
    assert mixing.mix(empty).count() == 0


def test_mix_comes_near_targets_and_leaves_texts_where_they_are(spark):
    # Made-up documents: two short sources, each with one long text that its rest can't hold.
    sizes = [(i, "ab"[i % 2], 900 if i < 2 else 10) for i in range(200)] + [(200, None, 700)]
    docs = spark.createDataFrame([(i, source, "word " * n) for i, source, n in sizes], "doc_id long, source string, text string")
    found = mixing.repetitions(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("taken"), F.first("target").alias("target"))
    assert all(0 <= r.target - r.taken < 10 for r in found.collect() if r.source)
    plan = mixing.mix(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan


def test_bucket_limits_have_the_least_padding():
    import numpy as np

    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])

    def padding(limits):
        return sum(n * (min(x for x in limits if x >= k) - k) for k, n in zip(lengths, counts, strict=True))

    best = min(padding([*cut, 30]) for cut in itertools.combinations(lengths[:-1].tolist(), 2))
    assert padding(packing.best_limits(lengths, counts, 3)) == best


def test_packed_pieces_are_the_whole_texts(docs, empty):
    rows = packing.pack(docs.dropDuplicates(), max_length=7, budget=40).collect()
    joined = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        joined[r.doc_id] = joined.get(r.doc_id, "") + r.text
    assert joined == {r.doc_id: r.text for r in docs.collect() if re.search(WORD, r.text or "")}
    for _, batch in itertools.groupby(sorted(rows, key=lambda r: (r.bucket, r.part, r.batch)), lambda r: (r.bucket, r.part, r.batch)):
        batch = list(batch)
        assert len(batch) * batch[0].bucket <= 40 and all(r.length <= r.bucket for r in batch)
    assert packing.pack(empty).count() == 0


def test_lengths_and_limits_count_tokens(spark):
    encoding, _ = token_spans.load_encoding()
    texts = ["读书破万卷下笔如有神" * 60, "internationalisation, " * 50, "short"]  # made up for the test
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pack(rows, max_length=64, budget=256).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [r for r in found if r.doc_id == i]
        assert "".join(r.text for r in own) == text
        assert sum(r.length for r in own) == len(encoding.encode_ordinary(text))
        assert all(r.length <= 64 for r in own)
