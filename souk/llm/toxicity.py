"""Toxic passages and document scores from a linear-chain random field.

The field tags every word as clean or toxic. A word's features are its
beginnings of 3 to 10 bytes, so inflected and compound forms share what is
known of their stem. Labels exist for documents only: beginnings that occur in
toxic documents far more often than chance marks the words they begin there as
toxic tokens, and the field is fitted to these tagged words.

Most words have no known beginning and all look alike to the field. Between
two known words the forward and backward messages therefore pass through a
power of one 2 x 2 matrix, and a document costs as much as it has known words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.fingerprints import text_bytes, word_spans
from souk.llm.storage import read_table

# Labelled documents that the model is fitted to, chosen by a hash of their id.
SAMPLE_DOCS = 8_000
# Characters that these documents may have together; the last ones give way.
SAMPLE_CHARACTERS = 200_000_000
PREFIX_BYTES = range(3, 11)
# Words around a toxic one that training sequences include.
CONTEXT = 16
# Strength of the quadratic pull of all weights towards 0.
PENALTY = 1.0
# Training sequences whose messages are held at a time.
BLOCK = 4_000
# Rows that filtering returns at a time, so that texts aren't all held twice.
RETURNED = 500

NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class ToxicModel:
    """Weights of the field and of the document score."""

    features: dict[bytes, int]  # known beginnings of words, with their place in ``weights``
    weights: np.ndarray  # how much each speaks for a toxic word
    bias: float
    moves: np.ndarray  # 2 x 2 transition weights
    scale: np.ndarray  # intercept and slope of the document score

    def __post_init__(self) -> None:
        # The first bytes of all known beginnings, to pass over most words at once.
        self.openings = np.zeros(1 << 16, bool)
        self.openings[[feature[0] << 8 | feature[1] for feature in self.features]] = True
        # One step onto an unknown word, taken apart for quick powers.
        values, vectors = np.linalg.eig(np.exp(self.moves) * [1.0, np.exp(self.bias)])
        self._vectors, self._inverse, self._values = vectors, np.linalg.inv(vectors), values / np.abs(values).max()

    def steps(self, k: int) -> np.ndarray:
        """``k`` steps over unknown words, up to a factor."""
        return (self._vectors * self._values**k) @ self._inverse


def known_words(text: str | None, model: ToxicModel) -> tuple[np.ndarray, np.ndarray, list[list[int]], int]:
    """Word numbers, byte spans and features of the words with a known beginning; the word count."""
    raw = (text or "").lower().encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_spans(data, NOT_WORD)
    long = np.flatnonzero(ends - starts >= PREFIX_BYTES[0])
    at = starts[long]
    likely = long[model.openings[data[at].astype(np.int64) << 8 | data[at + 1]]]
    words, features = [], []
    for word, start, end in zip(likely.tolist(), starts[likely].tolist(), ends[likely].tolist(), strict=True):
        keys = (raw[start : start + size] for size in PREFIX_BYTES if start + size <= end)
        if found := [model.features[key] for key in keys if key in model.features]:
            words.append(word)
            features.append(found)
    words = np.array(words, np.int64)
    return words, np.stack([starts[words], ends[words]]), features, len(starts)


def _beginnings(text: str | None) -> set[bytes]:
    words = set(re.findall(rb"[0-9a-z\x80-\xff]{%d,}" % PREFIX_BYTES[0], (text or "").lower().encode("utf-8", "surrogatepass")))
    return {word[:size] for word in words for size in PREFIX_BYTES if size <= len(word)}


def toxic_beginnings(texts: list[str | None], labels: np.ndarray) -> list[bytes]:
    """Word beginnings that toxic documents have beyond chance.

    The log-likelihood ratio against the overall share of toxic documents must
    exceed what the best of that many random features would reach.
    """
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return []
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        if label:
            toxic.update(_beginnings(text))
    tried = len(toxic)
    toxic = Counter({key: n for key, n in toxic.items() if n > 2})
    for text, label in zip(texts, labels, strict=True):
        if not label:
            clean.update(_beginnings(text) & toxic.keys())
    keys = sorted(toxic)
    bad, rest = np.array([toxic[k] for k in keys], float), np.array([clean[k] for k in keys], float)
    p = np.clip(bad / np.maximum(bad + rest, 1), 1e-9, 1 - 1e-9)
    ratio = bad * np.log(p / share) + rest * np.log((1 - p) / (1 - share))
    chosen = [keys[k] for k in np.flatnonzero((p > 0.8) & (ratio > np.log(tried + 1) + 3))]
    # A longer beginning tells no more than a shorter one that no clean document has.
    sure = {key for key in chosen if not clean[key]}
    return [key for key in chosen if not any(key[:size] in sure for size in range(1, len(key)))]


def training_windows(words: np.ndarray, n: int) -> list[tuple[int, int]]:
    """First word and end of windows that together hold all known ``words`` of a text of ``n`` words.

    A window has ``2 * CONTEXT`` words, or all of a shorter text.
    """
    windows, end = [], 0
    for word in words.tolist():
        if word >= end:
            begin = max(0, min(word - CONTEXT, n - 2 * CONTEXT))
            end = min(n, begin + 2 * CONTEXT)
            windows.append((begin, end))
    return windows


def _expected(score: np.ndarray, real: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and expected tag pairs; only ``real`` words count."""
    length = score.shape[1]
    ahead, behind = np.empty_like(score), np.ones_like(score)
    ahead[:, 0] = score[:, 0] / score[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * score[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (score[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    joint = ahead[:, :-1, :, None] * step * (score * behind)[:, 1:, None, :]
    joint *= (real[:, 1:] / joint.sum(axis=(2, 3)))[:, :, None, None]
    return both[:, :, 1] / both.sum(axis=2), joint.sum(axis=(0, 1))


def _fit_field(sequences: list[list[list[int]]], labels: list[float], n: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximum likelihood by gradient steps; known words carry the label of their sequence, others are clean."""
    weights, bias, moves = np.zeros(n), -2.0, np.zeros((2, 2))
    rows, length = len(sequences), max(2, *map(len, sequences))
    real = np.arange(length) < np.array([len(s) for s in sequences])[:, None]
    places = [(k, t, x, len(f)) for k, s in enumerate(sequences) for t, f in enumerate(s) for x in f]
    row, col, feature, beside = np.array(places, np.int64).T
    y = np.zeros((rows, length))
    y[row, col] = np.array(labels)[row]
    pairs = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & real[:, 1:]).sum() for b in (0, 1)] for a in (0, 1)])
    # Rare features take as long steps as frequent ones.
    curve = np.bincount(feature, beside, n) / 4 + PENALTY
    speed = [np.zeros(n), 0.0, np.zeros((2, 2))]
    for _ in range(150):
        emit = np.full((rows, length), bias)
        np.add.at(emit, (row, col), weights[feature])
        score = np.stack([np.zeros_like(emit), emit], axis=2)
        score = np.exp(score - score.max(axis=2, keepdims=True))
        p, joint = np.empty_like(y), np.zeros((2, 2))
        for k in range(0, rows, BLOCK):  # bounds the memory of the messages
            block = slice(k, k + BLOCK)
            p[block], found = _expected(score[block], real[block], np.exp(moves))
            joint += found
        gap = (y - p) * real
        slopes = [
            (np.bincount(feature, gap[row, col], n) - PENALTY * weights) / curve,
            gap.sum() / real.sum(),
            (pairs - joint) / real.sum() - 1e-3 * moves,
        ]
        speed = [0.9 * v + g for v, g in zip(speed, slopes, strict=True)]
        weights, bias, moves = weights + 0.5 * speed[0], bias + 0.5 * speed[1], moves + 0.5 * speed[2]
    return weights, float(bias), moves


def word_marginals(model: ToxicModel, words: np.ndarray, features: list[list[int]], n: int) -> np.ndarray:
    """Probability that each known word is toxic, by forward and backward messages."""
    step, plain, through = np.exp(model.moves), np.array([1.0, np.exp(model.bias)]), model.steps
    emits = [np.array([1.0, np.exp(min(50.0, model.bias + model.weights[f].sum()))]) for f in features]

    ahead, message, last = [], np.ones(2), -1
    for at, emit in zip(words, emits, strict=True):
        if last < 0 and at > 0:  # the first word has no step before it
            message, last = plain, 0
        message = message @ through(at - last - 1) if last >= 0 else message
        message = (message @ step if last >= 0 else message) * emit
        message, last = message / message.sum(), at
        ahead.append(message)
    found, message, last = np.empty(len(words)), np.ones(2), n
    for k in range(len(words) - 1, -1, -1):
        message = through(last - words[k] - 1) @ message
        both = ahead[k] * message
        found[k] = both[1] / both.sum()
        message = step @ (emits[k] * message)
        message, last = message / message.sum(), words[k]
    return found


def _evidence(expected: float) -> float:
    return float(np.log1p(expected))


def fit_toxicity(texts: list[str | None], labels: list[int]) -> ToxicModel:
    """Fit the field and the document score to labelled texts.

    Copies count once, so that the words of a much-copied toxic text don't all
    look toxic. Without both labels, or without any telling word, all scores
    equal the share of toxic texts.
    """
    once = dict(zip(texts, labels, strict=True))
    texts, y = list(once), np.array(list(once.values()), float)
    features = {key: k for k, key in enumerate(toxic_beginnings(texts, y))}
    model = ToxicModel(features, np.zeros(len(features)), -2.0, np.zeros((2, 2)), np.zeros(2))
    seen = [known_words(text, model) for text in texts]
    sequences, tags = [], []
    for (words, _, at, n), label in zip(seen, y, strict=True):
        known = dict(zip(words.tolist(), at, strict=True))
        for begin, end in training_windows(words, n):
            sequences.append([known.get(w, []) for w in range(begin, end)])
            tags.append(label)
    if sequences:
        model = ToxicModel(features, *_fit_field(sequences, tags, len(features)), np.zeros(2))
    x = np.array([_evidence(word_marginals(model, words, at, n).sum()) for words, _, at, n in seen])
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    scale = np.array([np.log(share / (1 - share)), 0.0])
    design = np.stack([np.ones_like(x), x])
    for _ in range(30 if x.any() else 0):  # Newton steps of a logistic fit with a small penalty
        p = 1 / (1 + np.exp(-(scale @ design)))
        curve = (design * (p * (1 - p))) @ design.T + 0.01 * np.eye(2)
        scale = scale + np.clip(np.linalg.solve(curve, design @ (y - p) - 0.01 * scale), -2, 2)
    model.scale = scale
    return model


def document_score(model: ToxicModel, text: str | None) -> tuple[float, list[dict]]:
    """Score of one text, and character offsets and probabilities of its toxic words."""
    words, (starts, ends), at, n = known_words(text, model)
    p = word_marginals(model, words, at, n)
    score = float(1 / (1 + np.exp(-(model.scale @ [1.0, _evidence(p.sum())]))))
    if not (p >= 0.5).any():
        return score, []
    characters = np.cumsum((text_bytes(text.lower()) & 0xC0) != 0x80)
    first, last = characters[starts] - 1, characters[ends - 1] - 1
    if characters[-1] != len(text):  # a few letters are longer in lower case
        origin = np.repeat(np.arange(len(text)), [len(letter.lower()) for letter in text])
        first, last = origin[first], origin[last]
    spans = zip(first, last + 1, p, strict=True)
    return score, [{"start": int(s), "end": int(e), "p": float(q)} for s, e, q in spans if q >= 0.5]


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``score`` (0 to 1) and ``spans``, the character
    offsets and probabilities of the words tagged toxic. NULL and empty texts
    get the score of a text without any known word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())]))
        for batch in batches:
            found = [document_score(model, text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([x for _, x in found], kind)],
                ["doc_id", "score", "spans"],
            )

    schema = "doc_id long, score double, spans array<struct<start:long,end:long,p:double>>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: ToxicModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``threshold``."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, RETURNED):
                part = batch.slice(start, RETURNED)
                clean = [document_score(model, text.as_py())[0] < threshold for text in part.column(at)]
                yield part.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Rows whose labels no model may learn from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS, characters: int = SAMPLE_CHARACTERS
) -> ToxicModel:
    """Fit to at most ``sample`` labelled rows outside the held-out fifth, of at most ``characters`` together.

    A doc_id that is labelled twice counts as toxic if one label says so.
    """
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # At most ``sample`` ids, whatever the size of the tables.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    so_far = F.sum(F.coalesce(F.length("text"), F.lit(0))).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "text"))
    rows = labelled.withColumn("so_far", so_far).where(F.col("so_far") <= characters).drop("so_far").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
    return fit_toxicity([row["text"] for row in rows], [int(row["toxic"]) for row in rows])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of ``folder``, learned from its labels."""
    docs = read_table(spark, folder, "documents")
    model = train_on(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
