"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ferrolake.llm.components import connected_components
from ferrolake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_fingerprints


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def components(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a B c", "Ä b C d", "a b c d e " * 9, "x\x85y z w q r s"])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("file_limit", [50_000, 3])
@pytest.mark.parametrize("distance", [2, 4])
def test_links_connect_exactly_the_near_fingerprints(spark, file_limit, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:12]:
        for _ in range(12):  # chains and clusters around some of them
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(start)
    signed = [int(np.array(p, np.uint64).view(np.int64)) for p in prints]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint"), distance, file_limit).collect()
    bits = {s: p for s, p in zip(signed, prints, strict=True)}
    near = [(a, b) for a in signed for b in signed if a < b and (bits[a] ^ bits[b]).bit_count() <= distance]
    assert all((bits[r["a"]] ^ bits[r["b"]]).bit_count() <= distance for r in links)
    assert components([(r["a"], r["b"]) for r in links], signed) == components(near, signed)


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 5), (5, 4), (4, 3), (9, 9)]
    random.Random(1).shuffle(links)
    got = {r["id"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == components(links, {i for link in links for i in link})
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def documents(spark):
    words = [f"w{i}" for i in range(300)]
    near = " ".join(words[:150] + ["other"] + words[151:])
    rows = [(5, " ".join(words), "a"), (3, " ".join(words).upper(), "b"), (9, near, "c"), (8, "a b c d e f g", "d"),
            (8, "a b c d e f g", "d"), (7, None, "e"), (6, "", None), (None, "no id but words enough", "f"),
            (None, "a b c d e f g", "g")]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, fp string")


def test_documents_with_nulls_and_repeated_rows(spark):
    rows, docs = documents(spark)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    groups = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert groups[5] == groups[3] == 3 and groups[8] == 8 and groups[7] == groups[6] == 6
    assert groups[9] == (3 if (prints[9] ^ prints[3]).bit_count() <= 4 else 9)
    assert sorted(str(r["component_id"]) for r in got if r["doc_id"] is None) == ["8", "None"]


def test_one_row_of_each_group_stays(spark):
    rows, docs = documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    groups = {r["component_id"] for r in near_duplicates(docs).collect()}
    assert sorted(map(str, ids)) == sorted(map(str, groups))
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_of_several_near_duplicates_without_ids_stays(spark):
    words = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, words), (None, words.upper()), (None, words + " "), (None, words), (None, "other words are here")],
                                 "doc_id bigint, text string")
    assert sorted(r["text"].lower().strip() for r in drop_near_duplicates(docs).collect()) == ["other words are here", words]
