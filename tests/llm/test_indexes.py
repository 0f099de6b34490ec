"""Spelling variants, dataset manifests and vector search on small made-up rows, against plain versions."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterworks.llm import graph_search, manifest, spelling, vector_search


def edits_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants_by_hand(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if edits_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("tile_rows", [3, 2048])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(spelling, "TILE_ROWS", tile_rows)
    rng = random.Random(1)
    # Made-up words over few letters, so that many are one edit apart, and some very long ones.
    words = ["".join(rng.choices("abé", k=rng.randint(2, 7))) for _ in range(1500)]
    words += ["ab" * 600] * 9 + ["ab" * 600 + "a"] * 4 + ["ab" * 300 + "b" + "ab" * 299] * 2
    table = spark.createDataFrame([(w,) for w in words + [None, ""]], "word string").repartition(5)
    for limits in ((4, 2, 2), (1, 1, 1.5)):
        got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table, *limits).collect()}
        assert got == variants_by_hand([w for w in words if len(w) >= 1], *limits)


def test_letter_runs_lower_only_ascii_and_empty_tables_have_no_variants(spark):
    # Made-up texts: null, empty, without letters, mixed case.
    rows = [(1, None), (2, ""), (3, "12 !"), (4, "Über-STRASSE x2Äh"), (None, "Ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))
    assert sorted(r["word"] for r in spelling.letter_runs(docs).collect()) == ["ab", "strasse", "x", "Äh", "Über"]
    assert spelling.group_variants(spelling.letter_runs(docs.limit(0))).count() == 0


def tree_by_hand(leaves):
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, place in zip(proofs, at):
            proof.append("><"[place & 1] + (nodes[place ^ 1] if place ^ 1 < len(nodes) else ""))
        nodes = [sha256("".join(nodes[k : k + 2]).encode()).hexdigest() for k in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    # Groups of 1 to 75 rows, a null group, repeated rows, null order values and a clashing column.
    sizes = {None: 4, "": 2, "de": 75, "en": 1, "é": 33}
    rows = [(g, None if k == 3 else k // 2, f"text {k // 2}" if k % 5 else None) for g, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, text string").repartition(4)
    table = table.withColumn("leaf", manifest.row_digest([F.col("doc_id"), F.col("text")])).withColumn("tree", F.lit("x"))
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda r: sha256((encode(r[1]) + encode(r[2])).encode()).hexdigest()
    groups = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, digest(r))) for g in sizes]
    trees = [tree_by_hand([digest(r) for r in group]) for group in groups]
    root, upper = tree_by_hand([top for top, _ in trees])
    want = Counter(
        (r[0], r[1], digest(r), top, root, tuple(proof + rest))
        for group, (top, proofs), rest in zip(groups, trees, upper) for r, proof in zip(group, proofs)
    )
    built = manifest.build_manifest(table, "lang", ["doc_id"])
    got = built.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert Counter((r["lang"], r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(r["proof"])) for r in got) == want
    assert {r["folded"] for r in got} == {root}
    if levels == 10:
        changed = built.select(manifest.fold_proof(F.sha2("leaf", 256), F.col("proof")).alias("folded")).distinct().collect()
        assert root not in {r["folded"] for r in changed}
        assert manifest.build_manifest(table.limit(0), "lang", ["doc_id"]).count() == 0


def vector_rows():
    """Made-up vectors: close groups, copies, other lengths, other norms and unusable ones."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 24)).astype(np.float32)
    x[500:900] = x[0] + 0.05 * rng.standard_normal((400, 24))
    x[900:1000] = x[1]
    x[1000:1100] *= 3
    odd = [(9000, None), (9001, []), (9002, [0.0] * 24), (9003, [1.0, None] * 12), (9004, [float("nan")] * 24), (None, [1.0] * 24)]
    return x, odd + [(9100 + k, [1.0, float(k)]) for k in range(4)]


def test_vector_search_finds_most_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 1000)
    x, odd = vector_rows()
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    rows = vector_search.search_vectors(table.where("vec_id % 10 = 0 or vec_id > 8999"), table, k=10).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == {*range(0, 3000, 10), *range(9100, 9104)}
    d, hits = x.astype(float), 0
    for q in range(0, 3000, 10):
        scores = d @ d[q]
        best = [k for k in np.lexsort((np.arange(3000), -scores)) if k != q][:10]
        hits += len(set(best) & {v for _, v, _ in got[q]})
        assert [r for r, _, _ in got[q]] == list(range(1, 11))
        assert np.allclose([s for _, _, s in got[q]], scores[[v for _, v, _ in got[q]]], rtol=1e-12, atol=1e-12)
    assert hits >= 0.95 * 3000
    # Fewer candidates than asked for: all of them, best first, ties by id.
    assert [(r, v) for r, v, _ in got[9103]] == [(1, 9102), (2, 9101), (3, 9100)]
    # All copies of a vector tie; the smallest ids come first.
    copies = [v for _, v, _ in got[910] if v == 1 or 900 <= v < 1000]
    assert copies == [1, *range(900, 910)][: len(copies)] and len(copies) > 3
    assert vector_search.search_vectors(table, table.limit(0)).count() == 0
    assert vector_search.search_vectors(table.limit(0), table).count() == 0


def test_graph_links_reach_nearly_all_nodes():
    data = np.random.default_rng(4).standard_normal((5000, 16)).astype(np.float32)
    layers = graph_search.build_graph(data, links=16, width=48)
    found = graph_search.search_graph(data, layers, data, 48)
    assert (found[:, 0] == np.arange(5000)).mean() > 0.99
    assert graph_search.build_graph(data[:1])[0].shape[0] == 1
