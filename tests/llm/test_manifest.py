"""Dataset manifests against a plain tree built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ferrolake.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of every leaf up to it."""
    nodes, place, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for leaf, at in enumerate(place):
            siblings[leaf] += [d for i, d in enumerate(runs[at // 8]) if i != at % 8]
        nodes, place = [digest(*run) for run in runs], [at // 8 for at in place]
    return nodes[0], siblings


def plain_manifest(rows) -> dict:
    """(leaf, subroot, root, digest of siblings) by id, for rows with distinct ids."""
    by_lang: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([plain_leaf(r) for r in by_lang[lang]]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    return {row[0]: (plain_leaf(row), trees[lang][0], root, digest(*trees[lang][1][i], *above[n]))
            for n, lang in enumerate(langs) for i, row in enumerate(by_lang[lang])}


SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


@pytest.mark.parametrize("block_height", [1, 4])
def test_equals_a_tree_built_in_one_piece(spark, block_height):
    sizes = {None: 1, "": 3, "de": 8, "en": 9, "fr": 64, "pt": 65, "zh-é": 600} | {f"x{i}": 1 for i in range(4)}
    rows = [(n * 1000 + i * 7, None if i % 5 == 0 else f"s{i}", lang, None if i % 3 else i, None if i % 11 == 1 else f"Täxt {i}")
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)] + [(None, "s", "en", 1, "no id")]
    # a third of the texts come back changed
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({
        "witness": F.lit("a column of the table's own"),
        "received_text": F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))})
    found = {r["doc_id"]: r for r in manifest.check_received(docs.repartition(5), block_height=block_height).collect()}
    expected = plain_manifest(rows)
    assert {i: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for i, r in found.items()} == expected
    intact = {r[0] for r in rows if r[0] is None or r[0] % 3 or r[4] is None}
    assert {i for i, r in found.items() if r["verified"]} == intact
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found.values())


def test_repeated_rows_and_ids(spark):
    rows = [(1, "s", "en", 1, "a"), (1, "s", "en", 1, "a"), (1, "s", "en", 1, "b"), (2, "s", "en", 1, "a")]
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["leaf"]) for r in found) == sorted((r[0], plain_leaf(r)) for r in rows)
    order = sorted(rows, key=lambda r: (r[0], plain_leaf(r)))
    assert {r["root"] for r in found} == {plain_tree([*map(plain_leaf, order)])[0]}


def test_no_documents(spark):
    assert manifest.check_received(spark.createDataFrame([], f"{SCHEMA}, received_text string")).count() == 0
