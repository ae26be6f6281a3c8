"""Benchmark items in documents against set arithmetic on their shingles."""

from __future__ import annotations

import random
import re

from ferrolake.llm.decontamination import contained_items, remove_contaminated


def shingles(text):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_pairs_match_exact_containment(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([5, 9, 20, 37, 59])))) for i in range(30)]
    items += [(30, items[0][1]), (31, "too short now"), (32, None), (None, items[1][1])]
    docs = [(0, None), (1, ""), (2, items[3][1].upper().replace(" ", ", ")), (None, items[3][1])]
    for i in range(3, 60):
        text = rng.choices(words, k=rng.choice([10, 400, 6000]))
        for _, item in rng.sample(items[:30], rng.choice([0, 1, 6])):
            part = item.split()
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = part
        docs.append((i, " ".join(text)))
    docs.append((70, " ".join(item for _, item in items[:30])))
    docs.append((70, "another row of the same document"))
    got = contained_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                          spark.createDataFrame(items, "item_id bigint, text string")).collect()
    wanted = {(d, i) for d, text in docs if d is not None for i, item in items
              if i is not None and (own := shingles(item)) and len(own & shingles(text)) >= 0.8 * len(own)}
    assert len(wanted) > 60 and {(r["doc_id"], r["item_id"]) for r in got} == wanted and len(got) == len(wanted)


def test_documents_without_items_stay_as_they_are(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"x {item} y", "a"), (2, "clean text", "b"), (2, "clean text", "b"), (3, None, None),
                                  (None, item, "c")], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert sorted(str(r["doc_id"]) for r in remove_contaminated(docs, benchmark).collect()) == ["2", "2", "3"]
    clean = docs.union(spark.createDataFrame([(None, "clean text", "d"), (None, None, "e")], docs.schema))
    assert sorted(str(r["doc_id"]) for r in remove_contaminated(clean, benchmark).collect()) == ["2", "2", "3", "None", "None"]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 5
    assert remove_contaminated(docs.limit(0), benchmark).columns == docs.columns


def test_short_items_are_found_as_a_whole(spark):
    items = ["Who was it", "who was", "Nobody", "", None, "one two three four", "one two three four five"]
    texts = ["I asked: who WAS it?", "who it was", "nobody, nobody", "zero one two three four", "one two three four five", "", None]
    benchmark = spark.createDataFrame([*enumerate(items), (9, "nobody")], "item_id bigint, text string")
    found = contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [
        (0, 0), (0, 1), (2, 2), (2, 9), (3, 5), (4, 5), (4, 6)]
