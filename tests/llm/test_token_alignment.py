"""Aligned tokens against the two tokenizer libraries and a plain comparison of all offsets."""

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from souk.llm import token_alignment
from souk.llm.storage import read_table, stored

# Texts made up for the test: special tokens as text, odd spaces, letters of several bytes.
ODD_TEXTS = [
    None, "", " ", "  ", "a ", "a\n b", "\n\n x", "a\t b  c ", "<s> </s> <unk> x", "<|endoftext|> hi", "日本 語 テスト",
    "▁x y", "é   x", "\x00 a", "\x1c b", "a　 b", "😀 😀😀 x's  don't", "x" * 70_000, "\r\n \r\n", "ﬁ ½ Ａ", "a b", "a b",
]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def tokens(libraries, text):
    """Ids and end offsets on both sides, or nothing where a tokenizer changes the text."""
    if not text:
        return None
    first, second = libraries
    letters = token_alignment.letters_of_bytes()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
    bytes_b = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    return a, np.cumsum([len(x) for x in bytes_a]).tolist(), b, np.cumsum([len(x) for x in bytes_b]).tolist()


def plain_alignment(libraries, texts):
    rows, counts = [], collections.Counter()
    for text in texts:
        found = tokens(libraries, text)
        if not found:
            rows.append((0, 0, 0, "", []))
            continue
        a, ends_a, b, ends_b = found
        groups, links, start = [], [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = [",".join(str(k) for k, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(sides))
            start = end
        i = j = 0
        while i < len(a) and j < len(b):
            links.append((a[i], b[j]))
            i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
        counts.update(links)
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    best = collections.Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for n_a, n_b, n_groups, digest, links in rows
    ]


def aligned(docs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
    found = token_alignment.align_tokens(docs, *paths)
    found = stored(found.withColumn("row", found.doc_id), "aligned")
    return token_alignment.link_scores(found, stored(token_alignment.pair_counts(found), "pair_counts"))


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 50, 0])
def test_alignment_equals_plain_comparison(spark, data_dir, libraries, monkeypatch, frequent):
    """With few or no pairs looked up in the tasks, the others are joined and nothing changes."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    documents = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").collect()
    texts = ODD_TEXTS + [r.text for r in documents if len(r.text or "") < 3000][:60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "'x' AS row", "1 AS pair")
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in aligned(docs).collect()}
    assert got == dict(enumerate(plain_alignment(libraries, texts)))


def test_empty_table_has_no_alignment(spark):
    assert aligned(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_ends_of_any_rising_offsets():
    rng = np.random.default_rng(3)
    for _ in range(300):
        size = int(rng.integers(1, 400))
        a, b = (np.append(np.flatnonzero(rng.random(size) < share) + 1, size + 1).astype(np.uint32) for share in rng.choice([0.05, 0.5, 0.95, 1], 2))
        runs, only_a, only_b = token_alignment.common_ends(a, b)
        found = [(i + k, j + k) for i, j, n in runs for k in range(n)]
        assert [int(a[i]) for i, _ in found] == [int(b[j]) for _, j in found] == sorted(set(a.tolist()) & set(b.tolist()))
        assert len(only_a) == len(only_b) == len(a) + len(b) - 2 * len(found)
