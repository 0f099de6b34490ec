"""Text operators on small made-up rows, against brute force, round trips or held-out accuracy."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterworks.llm import (
    embedding_dedup, exact_dedup, line_dedup, mixing, packing, sharding, simhash_dedup, token_scan, toxicity, url_rules,
)
from meterworks.llm.tokens import TextIds, token_bytes
from meterworks.sources.tables import stream_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber brick cedar dune ember frost grove haze iris jade kelp lime moss noon opal pine".split()

# Made-up texts: null, empty, white space, repeats, one very long, clashing ids.
ODD = [
    (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n ", "en", "a", 4), (4, "one two three four", "en", "a", 18),
    (5, "one two three four", "en", "b", 18), (5, "one two three four", "en", "b", 18), (None, "one two three four", None, None, 18),
    (6, "naïve Straße 日本 <|endoftext|>  two  spaces\n\n new\u00a0line ", "de", "b", 9), (7, "lime moss " * 30_000, "en", "a", 300_000),
]


@pytest.fixture(scope="module")
def odd(spark):
    # An extra column whose name clashes with one that operators add.
    return spark.createDataFrame(ODD, DOCS).withColumn("fingerprint", F.lit("x"))


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_token_bytes_equal_the_tokenizer(odd):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, ids in odd.select("text", token_bytes(F.col("text"))).collect():
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("special", [True, False])
def test_end_of_text_marks_are_special_only_where_asked(special):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(10)
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = not special
    encoder = TextIds(folder, special)
    # Made-up texts with the mark beside spaces, line ends, words and itself.
    parts = ["<|endoftext|>", "<|endoftext|>", "<|endof", "text|>", " ", " ", "\n", "lime", "'s", "42", "é"]
    texts = ["a <|endoftext|> b", "a" + " " * 2_000_000 + "b<|endoftext|>", "\n " * 600_000, "x" * 100_000] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert (50256 in np.frombuffer(encoder.encode(texts[0]), "<u4")) == special


def test_packed_pieces_rebuild_every_document(odd):
    rows = packing.pack_documents(odd, 64).collect()
    docs = {r["doc_id"]: r["ids"] for r in odd.select("doc_id", token_bytes(F.col("text")).alias("ids")).collect()}
    taken = Counter()
    places = {}
    for r in rows:
        ids = docs[r["doc_id"]] + (2).to_bytes(4, "little")
        assert zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])]) == r["ids_crc32"]
        taken[r["doc_id"]] += r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert taken == Counter({k: 0 for k in docs}) + Counter({k: (len(v) // 4 + 1) * (2 if k == 5 else 1) for k, v in docs.items()})
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(odd.limit(0), 64).count() == 0


def test_packed_pieces_hold_the_tokens_of_the_texts(odd):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in packing.pack_documents(odd, 64).collect():
        pieces.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["token_ids"], "<u4").tolist()
    for doc_id, text, *_ in ODD:
        ids = [i for _, piece in sorted(pieces[doc_id].items()) for i in piece]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]


def best_fit_by_hand(counts, capacity):
    rooms = []
    for length in np.flatnonzero(counts)[::-1]:
        for _ in range(counts[length]):
            fits = [k for k, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= length
            else:
                rooms.append(capacity - length)
    return len(rooms)


def test_packing_needs_no_more_sequences_than_best_fit():
    rng = np.random.default_rng(1)
    cases = [np.clip(rng.lognormal(4, 1, 3_000).astype(int), 1, 128), rng.integers(1, 129, 800), rng.choice([33, 47, 90], 700), [64], [70, 70, 70]]
    for lengths in cases:
        counts = np.bincount(lengths, minlength=129)
        plan, by_hand = packing.plan_packing(counts, 128), best_fit_by_hand(counts, 128)
        assert sum(times for _, times in packing.best_fit(counts, 128)) == by_hand
        assert -(-int(np.sum(lengths)) // 128) <= plan.sequences <= by_hand
    assert packing.plan_packing(np.zeros(129, int), 128).sequences == 0


def test_packing_finds_fillings_that_fit_exactly():
    counts = np.zeros(1025, int)
    counts[[768, 128]] = 100_000, 200_000
    assert packing.plan_packing(counts, 1024).sequences == 100_000


def test_toxicity_finds_held_out_insults_and_odd_texts_score(spark, odd):
    rng = random.Random(2)
    # "grump" stands for an insult in these made-up texts.
    rows = [(sentence(rng, 30) + (" grump" if k % 5 == 0 else "") + " " + sentence(rng, 9), int(k % 5 == 0)) for k in range(600)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows[:400], "text string, toxic int"))
    scored = spark.createDataFrame(rows[400:], "text string, toxic int").select("toxic", model.score_column(F.col("text")).alias("s"))
    assert all((s >= 0.7) == bool(toxic) for toxic, s in scored.collect())
    scores = [r[0] for r in odd.select(model.score_column(F.col("text"))).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    empty = toxicity.train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert odd.select(empty.score_column(F.col("text"))).first()[0] == 0.5


def test_token_scan_stitches_documents_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 50, n) for n in (0, 3, 500, 1, 0, 77, 12)]
    ids = np.concatenate([np.append(d, 99) for d in docs]).astype("<u2")
    cases = {"closed.bin": ids, "open.bin": ids[:-1], "empty.bin": ids[:0], "one.bin": np.array([5], "<u2")}
    for name, data in cases.items():
        (tmp_path / name).write_bytes(data.tobytes())
    files = spark.createDataFrame([(f"file://{tmp_path / n}", d.nbytes) for n, d in cases.items()], "file string, bytes long")
    rows = token_scan.count_document_tokens(files, 99, block_bytes=64).collect()
    found = {n: [r["n_tokens"] for r in sorted(rows, key=lambda r: r["number"]) if r["file"].endswith("/" + n)] for n in cases}
    lengths = [len(d) for d in docs]
    assert found == {"closed.bin": lengths, "open.bin": lengths, "empty.bin": [], "one.bin": [1]}


def repeats_by_hand(docs, min_words):
    """Lines to delete: those in any run of at least min_words words that came before."""
    seen, deleted = {}, {k: set() for k, _ in docs}
    for doc_id, text in docs:
        lines = text.split("\n")
        for p in range(len(lines)):
            for end in range(p + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[p:end]) >= min_words:
                    if seen.setdefault(tuple(lines[p:end]), (doc_id, p)) != (doc_id, p):
                        deleted[doc_id].update(range(p, end))
    return {k: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in deleted[k]) for k, t in docs}


def test_line_dedup_equals_brute_force(spark, odd):
    rng = random.Random(4)
    pool = [sentence(rng, n) for n in (1, 1, 2, 2, 3, 4, 5)] + [""]
    docs = [(k, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 25)))) for k in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table, 12).collect()}
    assert got == repeats_by_hand(docs, 12)
    rows = line_dedup.remove_repeated_lines(odd, 4).collect()
    assert len(rows) == len(ODD)
    assert Counter(r["text"] for r in rows if r["doc_id"] in (None, 1, 4, 5)) == {"one two three four": 1, None: 1, "": 3}
    assert line_dedup.remove_repeated_lines(table.limit(0)).count() == 0


def test_line_dedup_removes_repeated_runs_to_their_last_line(spark):
    rng = random.Random(9)
    long, short, own = sentence(rng, 60), sentence(rng, 20), sentence(rng, 9)
    docs = [(1, f"{long}\n{short}"), (2, f"{long}\n{short}"), (3, f"{own}\n{long}\n{short}\n\n{own}"), (4, short)]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {1: docs[0][1], 2: "", 3: f"{own}\n\n{own}", 4: short}


def test_shards_are_even_and_slots_have_no_gaps(spark, odd):
    docs = spark.range(997).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")).unionByName(odd.select("doc_id", "text"))
    rows = sharding.assign_shards(docs, 7, 16).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, slots.values())) == 997 + len(ODD)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(5)
    hosts = ["net", "example.net", "a.example.net", "notexample.net", "example.com", "b.example.com", "org", "x.org", ""]
    rules = sorted({(rng.choice(hosts[:-1]), rng.choice(["/", "/en/", "/en/a", ""]), rng.choice(["allow", "block"])) for _ in range(14)})
    urls = [f"http://{rng.choice(hosts).upper()}{rng.choice(['', '/', '/en/', '/en/abc?x=/de/', '/de/#y'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "a://b://net/", "http://net?q", "http://example.net/en/" + "a/" * 500_000, "http://net"]

    def expected(url):
        rest = (url or "").partition("://")[2]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, table).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {k: expected(u) for k, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_poisson_draws_follow_the_distribution_and_mixing_hits_its_weights(spark, odd):
    u = (np.arange(100_000) + 0.5) / 100_000
    for rate in (0.3, 2.0, 40.0, 5_000.0):
        draws = mixing.poisson_quantiles(rate, u)
        assert abs(draws.mean() - rate) < 0.01 * rate + 0.001 and abs(draws.var() - rate) < 0.02 * rate + 0.001
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 8 == 0, "s").otherwise("t").alias("source"))
    counts = Counter(r["source"] for r in mixing.mix_to_target(docs, 0.0).collect())
    assert abs(counts["s"] - 4000) < 300 and abs(counts["t"] - 4000) < 300
    mixed = mixing.mix_to_target(odd)
    assert mixed.columns == [*odd.columns, "copy"] and mixed.count() >= 0
    assert mixing.mix_to_target(odd.limit(0)).count() == 0


def test_exact_groups_keep_the_largest_id_across_restarts(spark, tmp_path):
    folder = tmp_path / "documents.parquet"
    rows = [(k, f"text {k % 7}" if k % 9 else None, "en", "a", 1) for k in range(60)]
    work = str(tmp_path / "work")
    for part in (ODD + rows[:30], rows[30:]):  # the second file arrives after the first run
        spark.createDataFrame(part, DOCS).coalesce(1).write.mode("append").parquet(str(folder))
        index = exact_dedup.update_digest_index(stream_table(spark, str(tmp_path), "documents"), work)
    got = exact_dedup.exact_groups(spark.read.parquet(str(folder)), index).collect()
    groups = {}
    for doc_id, text, *_ in ODD + rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = Counter((d, max(x for x in g if x is not None), len(g)) for g in groups.values() for d in g)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    x = (centres[rng.integers(0, 12, 300)] + 0.09 * rng.standard_normal((300, 16))).astype(np.float32)
    x[50:60] = x[0]
    odd_rows = [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0, None] * 8), (904, [float("nan")] * 16), (905, [1.0, 2.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + odd_rows
    got = {r["vec_id"]: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = u @ u.T >= 0.95
    root = list(range(300))
    for _ in range(300):
        root = [min(root[j] for j in np.flatnonzero(near[i])) for i in range(300)]
    for k in range(300):
        assert (got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (near[k].sum() - 1, root[k], root[k] == k)
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k and got[k]["kept"] for k, _ in odd_rows)


def test_short_vectors_link_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 1)
    turns = np.arange(40) * np.pi / 20
    flat = np.stack([np.cos(turns), np.sin(turns)], 1)
    groups = [flat, np.random.default_rng(11).standard_normal((40, 3))]
    rows = [(100 * g + k, v.tolist()) for g, x in enumerate(groups) for k, v in enumerate(x.astype(np.float32))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.link_embeddings(table).collect()}
    for g, x in enumerate(groups):
        u = x / np.linalg.norm(x, axis=1)[:, None]
        assert [got[100 * g + k] for k in range(40)] == ((u @ u.T >= 0.95).sum(1) - 1).tolist()


def test_simhash_groups_equal_brute_force(spark, odd):
    rng = random.Random(8)
    docs = [(k, sentence(rng, rng.randint(0, 60))) for k in range(80)]
    docs += [(100 + k, t.replace("amber", "AMBER", 1) + (" tail" if k % 3 else "")) for k, t in docs]

    def print_of(text):
        words = text.encode().lower().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: print_of(t) for k, t in docs}
    root = {k: k for k in prints}
    for _ in range(20):
        root = {a: min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    got = simhash_dedup.group_by_simhash(spark.createDataFrame(docs, "doc_id long, text string"), 3, 2).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["first_id"]) for r in got} == {k: (prints[k], root[k]) for k in prints}
    kept = simhash_dedup.drop_near_copies(odd)
    assert kept.columns == odd.columns
    assert Counter(r["text"] for r in kept.collect()) == {None: 1, "one two three four": 1, ODD[7][1]: 1, ODD[8][1]: 1}
    assert simhash_dedup.drop_near_copies(odd.limit(0)).count() == 0


def test_columns_named_like_those_that_operators_add(odd):
    docs = odd.withColumns({name: F.lit(1) for name in ("removed", "copy", "first_id", "line", "rate", "id")})
    assert sorted(line_dedup.remove_repeated_lines(docs, 4).columns) == sorted(docs.columns)
    assert sorted(mixing.mix_to_target(docs).columns) == sorted(docs.columns)
    assert simhash_dedup.drop_near_copies(docs).count() == 4
    assert line_dedup.remove_repeated_lines(docs, 4).count() == len(ODD)
