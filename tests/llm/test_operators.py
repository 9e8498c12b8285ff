"""Every corpus operator against a plain version of itself, on small rows made
up for the tests: nulls, empty texts, ties, repeats and odd characters."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from indicast.llm import (bpe, exact_dedup, fingerprints, line_dedup, packing, secret_scan, sharding, simhash,
                          substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, source string, lang string, hash string"


def id_and_text():
    return F.col("doc_id"), F.col("text")


def texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(400)]
    made = ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    near = [t.replace(" ", " x ", 1) for t in made[:10]]
    odd = [None, "", " ", "a  b\n c", " lead", "tail  ", "x <|endoftext|> y", "X <|ENDOFTEXT|> Y", "日本 語 🎉 á b ΑΣ İ ß ſ", "it's  'll\x1c x \x85 y",
           "\t\n", "ab" * 400, "We'll I'M x2y 12 ²½ ªº µ", "a\r\n b", "long " * 3000]
    return made + made[:8] + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    # the last column has a name that operators use themselves
    rows = [(i, t, f"s{i % 3}", None if i % 5 else "en", "h") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_secret_spans(spark):
    # made-up credentials
    key = "AKIA" + "ABCD1234" * 2
    only = "Zx9" + "aB3dE5fG7h" * 3
    rows = [(1, f"é password = 'hunter22' {key}"), (2, "secret=token:abcdef1"), (3, f"TOKEN: {'0a' * 20}"), (4, only),
            (5, None), (6, ""), (None, "api_key=abcdef"), (7, "api-key=abcdef token=abc")]
    found = secret_scan.span_report(secret_scan.scan_secrets(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("text"), F.lit("o"), F.lit("r"), {"doc_id": F.col("doc_id")}))
    got = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert got == {1: "assign:2:22,access:24:44", 2: "", 3: "assign:0:47,hex:7:47", 4: f"opaque:0:{len(only)}", 5: "", 6: "",
                   None: "assign:0:14", 7: ""}


def test_widely_copied_secret_is_an_example(spark):
    rows = [(i, "token=abcdef123", f"o{i}") for i in range(secret_scan.EXAMPLE_OWNERS)] + [(99, "token=only-here1", "o1")]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, o string"),
                                     F.col("text"), F.col("o"), F.col("o"), {"doc_id": F.col("doc_id"), "text": F.col("text")})
    masked = {r[0]: r[1] for r in found.select("doc_id", secret_scan.masked(F.col("text"), F.col("spans"))).collect()}
    assert masked.pop(99) == "[SECRET]" and set(masked.values()) == {"token=abcdef123"}


def test_secrets_with_few_owners_or_repositories_look_live(spark):
    # made-up credentials
    shared, forked, example = ("Zx9" + c * 2 + "aB3dE5fG7h" * 3 for c in "pqr")
    rows = [(shared, f"o{i}", f"r{i}") for i in range(2)]
    rows += [(forked, f"o{i}", "r") for i in range(12)] + [(example, f"o{i}", f"r{i}") for i in range(12)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "text string, o string, r string"),
                                     F.col("text"), F.col("o"), F.col("r"), {"text": F.col("text")})
    masked = {(r[0], r[1]) for r in found.select("text", secret_scan.masked(F.col("text"), F.col("spans"))).collect()}
    assert masked == {(shared, "[SECRET]"), (forked, "[SECRET]"), (example, example)}


def test_toxicity_learns_words_and_word_beginnings(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(30)]
        if i % 5 == 0:
            words[3] = "zzbad" if i % 2 else "qqbad" + words[3]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    known = spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int")
    rest = spark.createDataFrame([(i, t) for i, t, _ in rows[400:]] + [(1000, None), (1001, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_documents(rest, *id_and_text(), known).collect()}
    assert all((score[i] >= 0.5) == bool(y) for i, _, y in rows[400:])
    assert score[1000] == score[1001] < 0.5 and all(0 <= s <= 1 for s in score.values())


def test_block_bounds_change_no_neighbour():
    rng = np.random.default_rng(5)
    examples = []
    for _ in range(700):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False)).tolist()
        examples.append((terms, rng.integers(1, 4, len(terms)).tolist(), int(rng.integers(0, 2))))
    idf = rng.uniform(0.5, 3, 40)
    index = toxicity.BlockMaxIndex.build(examples, idf)
    told = sorted(examples, key=lambda e: (e[0], e[1], e[2]))
    dense = np.zeros((len(told), 40))
    for row, (t, c, _) in zip(dense, told, strict=True):
        row[t] = toxicity.unit_vector(t, c, idf)
    for t, c, _ in examples[:50]:
        query = np.zeros(40)
        query[t] = toxicity.unit_vector(t, c, idf)
        assert np.allclose(index.nearest(t, c)[1], np.sort(dense @ query)[::-1][:toxicity.NEIGHBOURS])


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, keep, best):
    groups = {}
    for i, t in enumerate(texts()):
        groups.setdefault(t or "", []).append(i)
    want = {(i, best(ids), len(ids), i == best(ids), sha(t)) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.mark_duplicates(docs, *id_and_text(), keep).collect()} == want


def test_trie_gives_up_subtrees_when_full():
    trie, out = exact_dedup.PatriciaTrie(largest=False, limit=200 + 5 * exact_dedup.NODE_BYTES), []
    rows = [(bytes([65 + i % 7]) * (i % 40), i) for i in range(500)]
    for text, i in rows:
        trie.insert(text, i, 1)
        if trie.held > trie.limit:
            out += trie.spill()
    out += trie.drain()
    assert sum(n for _, _, n in out) == 500
    assert {t: min(i for x, i, _ in out if x == t) for t, _, _ in out} == {t: min(i for x, i in rows if x == t) for t, _ in rows}


def test_trie_counts_the_memory_of_short_texts():
    texts = [f"{i * 7919:08d}".encode() for i in range(20_000)]
    tracemalloc.start()
    trie = exact_dedup.PatriciaTrie(largest=False)
    for i, text in enumerate(texts):
        trie.insert(text, i, 1)
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert 0.7 * used < trie.held < 2 * used
    assert trie.held == trie._size(trie.root) - exact_dedup.NODE_BYTES


def test_byte_level_ids_and_round_trip(docs):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {}
    for i, t in enumerate(texts()):
        ids = library.encode(t or "", add_special_tokens=False).ids
        want[i] = len(ids), sha(",".join(map(str, ids))), sha(t or "")
    assert {r[0]: tuple(r[1:]) for r in bpe.encode_digests(docs, *id_and_text(), path).collect()} == want
    assert {r[0]: len(r[1]) for r in bpe.encode_words(docs, *id_and_text(), path).collect()} == {i: w[0] for i, w in want.items()}


def test_packing(docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library, want = Tokenizer.from_file(path), set()
    for i, t in enumerate(texts()):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, k, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for k, s in enumerate(range(0, len(ids), 64))}
    rows = [tuple(r) for r in packing.pack_documents(docs, *id_and_text(), path, capacity=64).collect()]
    assert {r[:5] for r in rows} == want and len(rows) == len(want)
    used = {}
    for r in sorted(rows, key=lambda r: r[5:]):
        assert r[6] == used.get(r[5], 0)
        used[r[5]] = r[6] + r[3]
    assert max(used.values()) <= 64 and len(used) <= sum(used.values()) / 64 * 1.05 + 1


def test_shards(docs):
    rows = sharding.shard_documents(docs, *id_and_text(), shards=4).collect()
    made = [t or "" for t in texts()]
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in enumerate(made)}
    of = {}
    for r in rows:
        assert of.setdefault(made[r["doc_id"]], r["shard"]) == r["shard"]
    for s in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_smallest_capacity():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 20))]
        order = sharding.Order([sharding.Segment(s, 1, i) for i, s in enumerate(sizes)])

        def fits(capacity, sizes=sizes):
            shards, room = 0, 0
            for s in sizes:
                if s > capacity:
                    return False
                if s > room:
                    shards, room = shards + 1, capacity
                room -= s
            return shards <= 3

        assert order.smallest(3, hopeful=False) == next(c for c in range(1, sum(sizes) + 1) if fits(c))


def test_repeated_lines(docs):
    seen, holes, want = set(), set(), {}
    for i, t in enumerate(texts()):
        want[i] = []
        for k, line in enumerate([] if t is None else t.split("\n")):
            w = tuple(x for x in line.split(" ") if x)
            if not line.strip():
                continue
            if len(w) > 1000:
                continue                                  # one such line only: nothing to compare it with
            mine = set() if len(w) < line_dedup.MIN_WORDS else {(j, w[:j], w[j:]) for j in range(len(w) + 1)} | {(j, w[:j], w[j + 1:]) for j in range(len(w))}
            if w in seen or mine & holes:
                want[i].append(k)
            seen.add(w)
            holes |= mine
    assert {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs, *id_and_text()).collect()} == want


def test_short_lines_repeat_only_when_equal(spark):
    rows = [(1, "All rights reserved.\n\none two three"), (2, "one two four\n\nAll  rights reserved."), (3, "\t\nAll rights reserved.\n\t")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), *id_and_text())
    assert {r["doc_id"]: r["removed"] for r in found.collect()} == {1: [], 2: [2], 3: [1]}


def test_texts_with_a_line_of_their_own_stay(spark):
    common = "one sentence that many texts share"
    rows = [(1, common), (2, f"own title\n{common}"), (3, f"{common}\n\n "), (4, f"own title\n{common}"), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in left} == {1: (common, len(common)), 2: ("own title", 9), 5: ("", 0)}


def test_simhash_components(docs):
    import xxhash

    def fingerprint(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps = [fingerprint(t) for t in texts()]
    root = list(range(len(fps)))
    for _ in fps:
        root = [min(root[j] for j, g in enumerate(fps) if (f ^ g).bit_count() <= 3) for f in fps]
    got = {r[0]: (r[1], r[2]) for r in simhash.fingerprint_report(simhash.near_duplicates(docs, *id_and_text())).collect()}
    assert got == {i: (f"{f:016x}", root[i]) for i, f in enumerate(fps)}


def test_near_fingerprints_share_two_blocks():
    rng = random.Random(3)
    for radius in (0, 3, 6):
        masks = simhash.block_masks(radius)
        for _ in range(300):
            differing = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(mask & differing == 0 for mask in masks)
        assert all(-(1 << 63) <= mask < 1 << 63 for mask in masks)


def test_large_blocks_are_cut_into_tiles(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(10)]
    nodes = spark.createDataFrame([(x,) for x in {c ^ 1 << rng.randrange(62) for c in centres for _ in range(60)}], "fp long")
    parts = [{tuple(r) for r in simhash.connected_components(simhash.near_links(nodes, 3, size)).collect()} for size in (4096, 8)]
    assert parts[0] == parts[1] and len({root for _, root in parts[0]}) == 10


def test_edit_fingerprints(docs):
    made = [t or "" for t in texts()]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs, *id_and_text()).collect()}
    by_text = {}
    for i, t in enumerate(made):
        cut = len(t) // 4
        assert rows[i]["edited_sha256"] == sha(t[:len(t) - cut] + made[(i + 1) % len(made)][:cut])
        assert by_text.setdefault(t, rows[i]["fingerprint"]) == rows[i]["fingerprint"]
    long = [i for i, t in enumerate(made[:60]) if len(t.split()) > 80]
    assert min(rows[i]["near_edited"] for i in long) > 0.3 > max(rows[i]["near_next"] for i in long)


def test_every_text_with_words_has_an_anchor(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(5 + i % 2))) for i in range(40)]
    found = spark.createDataFrame(rows, "doc_id long, text string").select(fingerprints.anchors(F.col("text")).alias("a")).collect()
    assert all(r["a"] for r in found) and len({r["a"][0]["hash"] for r in found}) == 40


def test_likeness_sees_a_short_shared_passage(spark):
    word = lambda name, ks: [f"{name}{k}" for k in ks]
    a, shared = word("a", range(8000)), word("s", range(100))
    b = word("b", range(8000))
    rows = [(a[:500] + shared + a[500:], b[:3000] + shared + b[3000:]), (a, a), (a, b), (a[:3], []), ([], []),
            (a[:100] + shared[:12] + a[100:200], shared[:12] + b[:100])]
    text = spark.createDataFrame([(i, " ".join(x), " ".join(y)) for i, (x, y) in enumerate(rows)], "i int, a string, b string")
    found = text.select("i", fingerprints.anchors(F.col("a")).alias("a"), fingerprints.anchors(F.col("b")).alias("b"))
    got = {r[0]: r[1] for r in found.select("i", fingerprints.likeness(F.col("a"), F.col("b"))).collect()}
    assert 0.003 < got[0] < 0.01 and [got[i] for i in (1, 2, 3, 4)] == [1, 0, 0, 1] and got[5] > 0


def test_one_large_id_leaves_ranges_even(spark):
    ids = [*range(4000), 10**17]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    limits = fingerprints.range_limits(rows, F.col("doc_id"), 16)
    assert max(np.diff(np.searchsorted(ids, [0, *limits, 10**18]))) < 600
    after = {r["doc_id"]: r["next"]["doc_id"] for r in fingerprints.with_next(rows, F.col("doc_id"), ["doc_id"]).collect()}
    assert after == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def without_repeats(texts) -> dict:
    """What stays when every string of WIDTH bytes is looked up in all before it."""
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 2, int)
        for s in range(len(data) - substring_dedup.WIDTH + 1):
            if (w := data[s:s + substring_dedup.WIDTH]) in seen:
                gone[s + 1:s + 1 + len(w)] = 1
            seen.add(w)
        kept = bytes(b for b, g in zip(data, gone[1:-1], strict=True) if not g)
        want[i] = len(data), int(gone.sum()), int((np.diff(gone) == 1).sum()), sha(kept)
    return want


@pytest.mark.parametrize("most", [substring_dedup.MOST_STRINGS, 2, 0])
def test_repeated_passages(docs, most):
    found = substring_dedup.remove_repeats(docs, *id_and_text(), most).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == without_repeats(texts())


def test_passages_that_end_anywhere_around_an_anchor(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = letters(260)
    cuts = [sorted(rng.sample(range(261), 2)) for _ in range(150)]
    made = [letters(rng.randint(0, 90)) + passage[a:b] + letters(rng.randint(0, 90)) for a, b in cuts]
    made += ["a" * 99, "a" * 150, "a" * 150, "b" * 120, "ab" * 80]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(rows, *id_and_text()).collect()} == without_repeats(made)


def test_a_repeated_row_is_no_earlier_passage(spark):
    text = " ".join(map(str, range(200)))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").repartition(3)
    found = substring_dedup.remove_repeats(rows, *id_and_text()).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, 0), (1, 0), (2, len(text))]


def test_empty_tables(empty):
    assert exact_dedup.mark_duplicates(empty, *id_and_text()).count() == 0
    assert bpe.encode_digests(empty, *id_and_text(), tokenizer("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(empty, *id_and_text(), tokenizer("word_bpe_49k.json")).count() == 0
    assert sharding.shard_documents(empty, *id_and_text()).count() == 0
    assert line_dedup.repeated_lines(empty, *id_and_text()).count() == 0
    assert simhash.near_duplicates(empty, *id_and_text()).count() == 0
    assert fingerprints.fingerprint_edits(empty, *id_and_text()).count() == 0
    assert substring_dedup.remove_repeats(empty, *id_and_text()).count() == 0
    assert secret_scan.scan_secrets(empty, F.col("text"), F.col("source"), F.col("lang"), {"doc_id": F.col("doc_id")}).count() == 0
    assert toxicity.score_documents(empty, *id_and_text(), empty.select("doc_id", "text", F.lit(1).alias("toxic"))).count() == 0
