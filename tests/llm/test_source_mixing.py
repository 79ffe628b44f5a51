"""Mixes against targets shared out step by step and seats given one by one."""

import collections
import os
import re

import pytest

from souk.llm import source_mixing
from souk.llm.storage import read_table

DOCS = "doc_id long, source string, text string, target string, quota int"


def step_by_step_targets(sizes, weights, share, most):
    sources = sorted(s for s in sizes if s is not None) + ([None] if None in sizes else [])
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sources)}
    targets, left, unfilled = {}, share / 100 * sum(sizes.values()), set(sources)
    while unfilled:
        unit = left / sum(weight[s] for s in unfilled)
        full = [s for s in unfilled if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in unfilled}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            unfilled.discard(s)
    return targets


def check_mix(docs, rows, weights, share, most, block):
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    sizes, taken = collections.Counter(), collections.Counter()
    for r in docs:
        sizes[r.source] += words[r.doc_id]
    targets = step_by_step_targets(sizes, weights, share, most)
    assert len(rows) == len(docs)
    for r in rows:
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[r.source] and 0 <= r.taken <= most * r["size"]
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
    for source, n in collections.Counter(r.source for r in docs).items():
        assert abs(taken[source] - targets[source]) <= block * (1 + n**0.5)


@pytest.mark.parametrize("share", [40, 100, 150, 200])
def test_sources_come_near_their_targets(spark, data_dir, share):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    mix = source_mixing.mix_sources(docs, (5, 2, 1), share)
    rows = mix.collect()
    check_mix(docs.collect(), rows, (5, 2, 1), share, 2, source_mixing.BLOCK)
    again = source_mixing.mix_sources(docs.repartition(5), (5, 2, 1), share).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_odd_rows(spark):
    rows = [(1, "a", "one two", "", 1), (1, "a", "one two", "", 1), (2, None, " lead  and trail \n", "", 1), (3, "", None, "", 1)]
    rows += [(4, "b", "", "", 1), (5, "c", "\t\x0b \n", "", 1), (6, "a", "w " * 30_000, "", 1), (None, "a", "x\x1fy z", "", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    check_mix(docs.collect(), source_mixing.mix_sources(docs, (2, 1), 150, 2, block=1).collect(), (2, 1), 150, 2, 1)
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
    assert source_mixing.mix_sources(docs.where("size(split(text, 'o')) = 1 AND doc_id = 4")).first().taken == 0


def test_seats_go_to_the_highest_quotients(spark):
    parties = [(g, p, size, seats) for g, seats, sizes in [
        (0, 7, [53, 24, 23]), (1, 1000, [1, 999, 5000, 7, 7]), (2, 0, [5, 6]), (3, 3, [9] * 8), (4, 5, [0, 10]), (5, 0, [0, 0]),
    ] for p, size in enumerate(sizes)]
    got = source_mixing.highest_quotients(spark.createDataFrame(parties, "g int, p int, size long, seats long"), ["g"], "p", "size", "seats")
    want = {(g, p): 0 for g, p, _, _ in parties}
    for g, seats in {(g, seats) for g, _, _, seats in parties}:
        for _ in range(seats):
            best = max((x for x in parties if x[0] == g), key=lambda x: (x[2] / (2 * want[x[:2]] + 1), -x[1]))
            want[best[:2]] += 1
    assert {(r.g, r.p): r.quota for r in got.collect()} == want
