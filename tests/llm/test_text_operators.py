"""Text operators against brute force, exact round trips and held-out labels."""

import collections
import hashlib
import os
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm import (
    benchmark_overlap,
    near_duplicates,
    nearest_neighbours,
    packing,
    quality,
    repeated_passages,
    token_ids,
    toxicity,
    wavelet_files,
    web_archive,
)
from souk.llm.storage import new_folder, read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{k}" for k in range(5000)]


def passage(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, sample):
    return {r.doc_id: r.text for r in read_table(spark, sample, "documents").select("doc_id", "text").collect()}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts, percent):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = collections.defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    shared = collections.Counter()
    for ids in holders.values():
        shared.update((a, b) for a in ids for b in ids if a < b)
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_duplicates_match_all_pairs(spark, sample, texts):
    got = near_duplicates.near_duplicate_groups(spark, sample).collect()
    want = brute_components(texts, 85)
    assert len(got) == len(want)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_in_a_family_of_edited_copies(spark):
    """A hot bucket whose members are linked only partly."""
    base, rows = passage(1, 300).split(), []
    for k in range(400):
        rng, words = np.random.default_rng(k), list(base)
        for at in rng.integers(0, 300, k % 14):
            words[at] = f"x{k}"
        rows.append((k, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "two words"), (1004, "TWO  words"), (1003, "two words")]
    got = near_duplicates.near_duplicates(table(spark, rows)).collect()
    want = brute_components(dict(rows), 85)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, *v) for i, v in want.items()}


def test_signature_estimates_similarity():
    rng = np.random.default_rng(0)
    gaps = []
    for _ in range(60):
        items = np.unique(rng.integers(0, 1 << 63, 300).astype(np.uint64))
        a, b = near_duplicates.signature(items[:250]), near_duplicates.signature(items[50:])
        gaps.append((a == b).mean() - 200 / 300)
    assert abs(np.mean(gaps)) < 0.02
    assert np.std(gaps) < np.sqrt(2 / 9 / near_duplicates.POSITIONS) * 1.15


def test_repeated_passages_survive_shifts(spark):
    shared, rows, planted = passage(7, 55), [], set()
    for k in range(120):
        text = f"{passage(100 + k, 20 + k)} {passage(500 + k, 90)}"
        if k % 3 == 0:
            text = f"{passage(100 + k, 20 + k)} {shared} {passage(500 + k, 90)}"
            planted.add(k)
        rows.append((k, text))
    rows += [(900, None), (901, ""), (902, "short"), (None, rows[0][1])]
    docs = table(spark, rows)
    found = repeated_passages.repeated_passages(docs)
    got = found.collect()
    assert {r.doc_id for r in got} == planted - {0}
    by_id = dict(rows)
    for r in got:
        assert r.source_doc_id in planted and r.source_doc_id < r.doc_id
        assert by_id[r.doc_id][r.start : r.end] in shared
    left = {r.doc_id: r.text for r in repeated_passages.without_passages(docs, found).collect()}
    for r in got:
        text = by_id[r.doc_id]
        assert left[r.doc_id] == text[: r.start] + text[r.end :]
    assert all(left[i] == t for i, t in rows if i is not None and i not in {r.doc_id for r in got})


def test_every_passage_of_51_words_is_found(spark):
    """Ordinary, repetitive and unspaced passages, each in two documents."""
    shared = [passage(10_000 + k, 51) for k in range(300)]
    shared += [" ".join((["0"] * 51, ["buy", "now"] * 26, ["a", "b", "c"] * 17)[k][:51]) for k in range(3)]
    rng = np.random.default_rng(4)
    shared += ["".join(map(chr, rng.integers(first, first + size, 51))) for first, size in ((0x4E00, 5000), (0x3042, 80), (0x0E01, 40))]
    rows = []
    for k, text in enumerate(shared):
        for copy in (0, 1):
            rows.append((2 * k + copy, f"{passage(20_000 + 2 * k + copy, 30 + k % 7)} {text} {passage(30_000 + 2 * k + copy, 40)}"))
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(table(spark, rows)).collect()}
    assert set(found) == {2 * k + 1 for k in range(len(shared))}
    for k, text in enumerate(shared):
        r = found[2 * k + 1]
        assert r.source_doc_id == 2 * k and r.n_words >= 31
        assert rows[2 * k + 1][1][r.start : r.end] in text


def test_chunks_cover_the_text_and_ignore_what_is_far_away():
    rng, gear = np.random.default_rng(6), repeated_passages
    reach = gear.NEIGHBOURS + gear.MEMORY
    for values in (1, 2, 3, 50, 1 << 40):
        for n in (1, 2, 5, 12, 400):
            words = rng.integers(0, values, n).astype(np.uint64)
            starts, hashes = gear.chunk_starts(words), gear.gear_hashes(words)
            lowest = [k for k in range(n) if hashes[k] == hashes[max(0, k - gear.NEIGHBOURS) : k + gear.NEIGHBOURS + 1].min()]
            assert starts.tolist() == sorted({0, *lowest})
            moved = gear.chunk_starts(np.concatenate([rng.integers(0, 99, 5).astype(np.uint64), words])) - 5
            assert set(moved[moved >= reach]) == set(starts[starts >= reach])
    text = f" {passage(3, 300)}\n"
    _, begin, length, word, n_words = gear.chunks(text)
    assert word.tolist() == [0, *np.cumsum(n_words)[:-1]] and n_words.sum() == 300
    assert " ".join(text[a : a + n] for a, n in zip(begin, length)) == text.strip()


def test_phrases_from_many_documents_are_no_passage():
    words = np.arange(0, 70, 7)
    assert gear_join(words, np.arange(10)) == [] and gear_join(words, np.zeros(10, int)) == [(0, 10)]
    assert gear_join(np.array([0, 7, 14, 100]), np.array([1, 1, 2, 1])) == [(0, 3)]


def gear_join(words, sources):
    return repeated_passages.join_repeats(words, np.full(len(words), 7), sources, 20)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_ids.default_tokenizer())


# Made up to try word borders, contractions, marks and special tokens.
ODD_TEXTS = [None, "", "  \n", "it's o'clock, DON'T!", "a.'s b—c x,—y é, é,", "<|endoftext|> <|ENDOFTEXT|> end.<|endoftext|>", "ǅ İstanbul ΑΣ ΑΣ.  x y\x1cz", "é, 12.5% $%&", "😀😀 hi***"]


def test_word_encoder_equals_the_library(texts, tokenizer):
    encoder = token_ids.WordEncoder(token_ids.default_tokenizer())
    letters = [f"{chr(code)} a{chr(code)}b" for code in range(0xA1, 0x260)]
    for text in [*ODD_TEXTS, *letters, *list(texts.values())[:150]]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


def test_word_encoder_stays_small(tokenizer):
    encoder = token_ids.WordEncoder(token_ids.default_tokenizer())
    # Made up: long texts without spaces, then more different words than are worth keeping.
    for k in range(50):
        text = f"{k}日本語の文章には空白がない。" * 100
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(map(len, encoder.known)) < 10_000
    letters = "abcdefghijklmnopqrstuvwxyz"
    for a in letters:
        encoder.encode(" ".join(a + b + c + d + "é." for b in letters for c in letters for d in letters))
    held = [*encoder.known.items(), *encoder.older.items()]
    assert sum(sys.getsizeof(x) for pair in held for x in pair) < 50_000_000


def test_encoding_holds_no_second_copy_of_all_texts(monkeypatch):
    encoder = token_ids.WordEncoder(token_ids.default_tokenizer())
    monkeypatch.setattr(token_ids, "AT_ONCE", 1 << 16)
    texts = pa.array([None, *["some words " * 1000] * 1000])
    before = pa.total_allocated_bytes()
    most = max(pa.total_allocated_bytes() - before for _ in encoder.encode_all(texts))
    assert most < texts.nbytes / 4


def test_a_word_is_tokenized_once_whatever_its_capitals_and_punctuation(tokenizer, monkeypatch):
    encoder = token_ids.WordEncoder(token_ids.default_tokenizer())
    seen, model = [], encoder.model

    class Counting:
        def tokenize(self, word):
            seen.append(word)
            return model.tokenize(word)

    monkeypatch.setattr(encoder, "model", Counting())
    # Made up: one word in several forms, and odd words that end like it.
    texts = ["Zorgle, zorgle. ZORGLE!", None, "", " zorgle zorgle?! x—zorgle, x—. x— x—, İ. İ ", "zorgle*** 12.5% 12.5"]
    monkeypatch.setattr(token_ids, "AT_ONCE", 30)
    for ids, text in zip(encoder.encode_all(pa.array(texts)), texts, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text
    assert seen.count("zorgle") == 1


def test_packing_starts_no_python_workers_for_its_plan(spark):
    pieces = spark.range(50).selectExpr("id AS doc_id", "0L AS start", "id * 80 + 1 AS length")
    assert "ExistingRDD" not in packing.pack(pieces)._jdf.queryExecution().toString()


def test_packing_places_every_token_once(spark, sample, texts, tokenizer):
    rows = packing.packed_documents(spark, sample).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc_id in list(texts)[::20]:
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    tokens = sum(r.length for r in rows)
    assert tokens / (4096 * len(by_sequence)) > 0.95


def test_short_documents_fill_sequences(spark):
    docs = table(spark, [(k, f"w{k % 7}") for k in range(20_000)])
    rows = packing.pack(packing.token_pieces(docs, token_ids.default_tokenizer())).collect()
    assert len(rows) == 20_000
    ends = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and sum(ends.values()) > 0.95 * 4096 * len(ends)


def test_toxic_spans_lie_in_the_original_text():
    texts = [f"{passage(k, 80)} {'zorg' if k % 4 == 0 else 'plain'} {passage(k + 999, 80)}" for k in range(300)]
    model = toxicity.fit_toxicity(texts, [int(k % 4 == 0) for k in range(300)])
    text = f"İİİ {passage(5, 20)} İ ZORG {passage(6, 20)}"
    _, spans = toxicity.document_score(model, text)
    assert [text[s["start"] : s["end"]] for s in spans] == ["ZORG"]


def test_cutting_stock_plan_reaches_the_bound():
    # 3 of 5 and 2 of 7 fill 16 only together with what is left of the others.
    sizes, counts = np.array([9, 7, 5, 2]), np.array([100.0, 100.0, 60.0, 30.0])
    _, used = packing.solve(sizes, counts, 16)
    assert used.sum() == pytest.approx((900 + 700 + 300 + 60) / 16, rel=0.03)
    rows = packing.plan({9: 100, 7: 100, 5: 60, 2: 30}, 16)
    for size, n in {9: 100, 7: 100, 5: 60, 2: 30}.items():
        ranks = sorted((low, high) for s, low, high, *_ in rows if s == size)
        assert [0, *[h for _, h in ranks]] == [*[low for low, _ in ranks], n]
    assert packing.plan({}, 16) == []


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(3).integers(0, 300, 5000).astype(np.uint32)
    matrix = wavelet_files.WaveletMatrix.from_bytes(wavelet_files.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for at in (0, 1, 511, 512, 4999):
        assert matrix.access(at) == ids[at]
    for value in (0, 7, 299, 70000):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 100, 3000) == ((places >= 100) & (places < 3000)).sum()
        assert [matrix.select(value, k) for k in range(len(places))][:9] == places[:9].tolist()
    with pytest.raises(IndexError):
        matrix.select(7, 10_000)


def test_token_files_round_trip(spark, texts, tokenizer):
    rows = [(k, t) for k, t in enumerate([*ODD_TEXTS, *list(texts.values())[:60]])]
    path = new_folder(spark, "tokens")
    wavelet_files.write_token_files(table(spark, rows[::-1]), token_ids.default_tokenizer(), path, shard_tokens=5000)
    got = sorted(wavelet_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.doc_id)
    at = 0
    for r, (doc_id, text) in zip(got, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc_id, at, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def ascii_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_overlap_matches_scan(spark, sample, texts):
    items = [(r.item_id, r.text) for r in read_table(spark, sample, "benchmark").collect()]
    items += [(9001, "Short É item"), (9002, "..."), (9003, None), (9004, "the the the the the the the the the the the"), (9005, "Qwxyz")]
    long = dict(items)[items[0][0]]
    rows = [*list(texts.items()), (5001, "x short É ITEM y"), (5002, "short é item"), (5003, None), (5004, "the " * 12), (5005, f"...{long.upper()}!"), (5006, "a qwxyz"), (5007, "QWXYZ")]
    windows = collections.defaultdict(set)
    for item_id, text in items:
        words = ascii_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item_id))
    sizes = {len(w) for w in windows}
    want = {}
    for doc_id, text in rows:
        words, hit, found = ascii_words(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc_id] = (len(words), len(hit), len(found), digest, bool(hit), sorted(hit))
    got = benchmark_overlap.benchmark_overlap(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want
    assert sum(v[4] for v in want.values()) > 5


def test_benchmark_windows_too_many_to_broadcast(spark, sample):
    docs, items = read_table(spark, sample, "documents"), read_table(spark, sample, "benchmark")
    want = sorted(benchmark_overlap.overlaps(docs, items).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(benchmark_overlap.overlaps(docs, items).collect()) == want != []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_archive_round_trip(spark):
    big, small = "é" * 600, "tiny"
    rows = [(3, "u", big), (9, "u\r\nX: y", big), (5, None, big), (1, "u", small), (2, "u", small), (4, "u", None), (9, "again", big)]
    path = new_folder(spark, "archive")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    archive = web_archive.read_archive(spark, path)
    got = archive.collect()
    html = {3: big, 9: big, 5: big, 1: small, 2: small, 4: ""}
    assert sorted(r.page_id for r in got) == [1, 2, 3, 4, 5, 9, 9]
    for r in got:
        assert bytes(r.payload).decode() == html[r.page_id]
        assert r.payload_digest == hashlib.sha1(r.payload).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 9) if r.page_id in (3, 5) else ("response", None))
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for r in web_archive.warc_records(archive).collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4


def test_nearest_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "CANDIDATE_BLOCK", 64)
    rng = np.random.default_rng(5)
    vectors = {k: rng.normal(size=16).astype(np.float32).tolist() for k in range(300)}
    vectors |= {k: vectors[0] for k in range(300, 330)}
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0] * 3), (None, [1.0] * 16)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in nearest_neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    assert set(got) == {0, 50, 100, 150, 200, 250, 300}
    for q, found in got.items():
        exact = sorted((float(np.sqrt(((np.array(v) - np.array(vectors[q])) ** 2).sum())), k) for k, v in vectors.items() if k != q)
        assert [k for _, k in found] == [k for _, k in exact[:10]]
        assert np.allclose([s for s, _ in found], [s for s, _ in exact[:10]], rtol=1e-12)


def test_only_vectors_within_reach_leave_a_tile(spark):
    rng = np.random.default_rng(8)
    rows = spark.createDataFrame([(k, rng.normal(size=8).tolist(), 2.0) for k in range(2000)], "vec_id long, embedding array<double>, reach double")
    vectors = nearest_neighbours.usable(rows).join(rows.select("vec_id", "reach"), "vec_id")
    block = nearest_neighbours._in_blocks(vectors, 1).toArrow()
    side = nearest_neighbours.Side({x: block[x][0].as_buffer() for x in nearest_neighbours.SIDE}, 8)
    exact = np.sqrt(((side.vectors[:, None] - side.vectors) ** 2).sum(axis=2))
    np.fill_diagonal(exact, np.inf)
    found = [np.concatenate(x) for x in zip(*nearest_neighbours.within_reach(side, side, 5), strict=True)]
    assert len(found[0]) == np.minimum((exact <= 2).sum(axis=1), 5).sum()
    assert np.array_equal(found[2], exact[found[0], found[1]])
    assert (nearest_neighbours.farthest(side, side, 5).max(axis=1) >= np.sort(exact, axis=1)[:, 4]).all()


def test_near_duplicates_shuffle_only_likely_texts(spark, sample, monkeypatch):
    plans = {}
    keep = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: plans.setdefault(name, df) and keep(df, name))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates.near_duplicate_groups(spark, sample)
        plan = plans["sets"]._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The exact join comes first in the plan's tree, so it runs after the bitmap filter.
    assert [("getbit" in line) for line in plan.splitlines() if "Join" in line][:2] == [False, True]


def area_under_curve(scores, labels):
    order = np.argsort(scores, kind="stable")
    _, inverse, counts = np.unique(np.array(scores)[order], return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[inverse]
    positive = np.array(labels)[order] == 1
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(labels) - n))


NO_TOXIC_WORD = "about 6 % of the texts labelled toxic hold no toxic word, so scores by words stay just below 0.97"


@pytest.mark.parametrize(
    "query, label, area",
    [
        (quality.document_quality, "quality", 0.97),
        (toxicity.toxic_documents, "toxic", 0.95),
        pytest.param(toxicity.toxic_documents, "toxic", 0.97, marks=pytest.mark.xfail(reason=NO_TOXIC_WORD, strict=True)),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, label, area):
    folder = os.path.join(data_dir, "sf0.1")
    scored = query(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    rows = scored.where(F.col("held_out") & F.col(label).isNotNull()).select("score", "predicted", label).collect()
    assert len(rows) > 500
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.95
    assert area_under_curve([r.score for r in rows], [r[label] for r in rows]) > area


def test_toxic_spans_and_odd_texts(spark):
    # Made-up words stand for toxic ones.
    texts = [f"{passage(k, 80)} {'Zorg zorgling' if k % 4 == 0 else ''} {passage(k + 999, 80)}" for k in range(300)]
    model = toxicity.fit_toxicity(texts, [int(k % 4 == 0) for k in range(300)])
    rows = toxicity.score_toxicity(table(spark, [(0, None), (1, ""), (2, "plain É words, ZORGY zorg")]), model).orderBy("doc_id").collect()
    assert rows[0].score == rows[1].score < 0.5
    assert rows[2].score > 0.5
    assert [(s.start, s.end) for s in rows[2].spans] == [(15, 20), (21, 25)]
    assert toxicity.fit_toxicity([], []).scale[1] == 0


def test_toxic_words_in_short_texts_and_last_words():
    # Made-up words stand for toxic ones.
    texts = [f"{passage(k, 4)} {'zorg' if k % 4 == 0 else 'plain'} {passage(k + 999, 3)}" for k in range(300)]
    short = toxicity.fit_toxicity(texts, [int(k % 4 == 0) for k in range(300)])
    score, spans = toxicity.document_score(short, "w1 zorg w2")
    assert score > 0.5 > toxicity.document_score(short, "w1 plain w2")[0]
    assert [(s["start"], s["end"]) for s in spans] == [(3, 7)]

    ends = ["zorg" if k % 8 == 0 else "blarg" if k % 8 == 4 else "plain" for k in range(400)]
    texts = [f"{passage(k, 60)} {end} {passage(k + 999, 70) if end == 'zorg' else ''}" for k, end in enumerate(ends)]
    model = toxicity.fit_toxicity(texts, [int(k % 4 == 0) for k in range(400)])
    assert (model.weights > 0).all()
    assert toxicity.document_score(model, f"{passage(5000, 60)} blarg")[1]


def test_training_windows_hold_every_known_word():
    rng = np.random.default_rng(2)
    for n in (1, 5, 31, 32, 33, 400):
        for count in (1, n // 3 + 1, n):
            words = np.sort(rng.choice(n, count, replace=False))
            windows = toxicity.training_windows(words, n)
            assert all(any(begin <= w < end for begin, end in windows) for w in words)
            assert all(begin >= 0 and end - begin == min(n, 2 * toxicity.CONTEXT) for begin, end in windows)


def test_marginals_equal_full_forward_backward():
    model = toxicity.ToxicModel({}, np.array([3.0, 1.0]), -1.5, np.array([[0.2, -0.4], [-0.1, 0.9]]), np.zeros(2))
    words, features, n = np.array([0, 3, 4, 9]), [np.array([0]), np.array([1]), np.array([0, 1]), np.array([0])], 12
    emit = np.ones((n, 2)) * [1, np.exp(model.bias)]
    for at, f in zip(words, features, strict=True):
        emit[at, 1] = np.exp(model.bias + model.weights[f].sum())
    step = np.exp(model.moves)
    ahead, behind = [emit[0]], [np.ones(2)]
    for t in range(1, n):
        ahead.append((ahead[-1] @ step) * emit[t])
        behind.insert(0, step @ (emit[n - t] * behind[0]))
    p = np.array(ahead) * np.array(behind)
    assert np.allclose(toxicity.word_marginals(model, words, features, n), (p[:, 1] / p.sum(axis=1))[words])


def test_empty_documents(spark):
    docs = table(spark, [])
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_passages.repeated_passages(docs).count() == 0
    assert packing.pack(packing.token_pieces(docs, token_ids.default_tokenizer())).count() == 0
