"""Filter audits against applying the filters one after the other in every order."""

import collections
import itertools
import math
import os
import re

import pytest

from souk.llm import filter_audit
from souk.llm.storage import read_table


def apply_in_turn(docs, labels):
    good, toxic = ({r.doc_id for r in labels if r[c] == 1} for c in ("quality", "toxic"))
    first, failed = {}, []
    for r in docs:
        text = r.text or ""
        first[text] = min(first.get(text, r.doc_id), r.doc_id)
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < r.doc_id,
        }
        failed.append((r.source or "", r.doc_id, {f for f, x in fails.items() if x}))
    want = {}
    for part in {p for p, _, _ in failed}:
        rows, total = [(i, f) for p, i, f in failed if p == part], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            alive = rows
            for step, f in enumerate(order, 1):
                removed, alive = [x for x in alive if f in x[1]], [x for x in alive if f not in x[1]]
                total[f] += len(removed)
                want[part, "".join(order), step] = [
                    len(alive), len(removed), sum(f in x[1] for x in rows) - len(removed), sum(x[1] == {f} for x in rows),
                    sum(x[0] in good for x in removed), sum(x[0] in toxic for x in removed),
                ]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    return want


def audit(docs, labels):
    rows = filter_audit.audit_orders(filter_audit.document_failures(docs, labels), filter_audit.FILTERS).collect()
    got = {tuple(r)[:3]: list(r)[3:] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_every_order_of_all_documents(spark, data_dir, sample):
    docs, labels = (read_table(spark, os.path.join(data_dir, sample), name) for name in ("documents", "labels"))
    assert audit(docs, labels) == apply_in_turn(docs.collect(), labels.collect())


def test_odd_rows(spark):
    long_text = " ".join(f"w{k}" for k in range(30_000))
    rows = [(1, None, None), (2, "", ""), (3, "a", "X"), (3, "a", "X"), (3, "b", "X"), (4, "a", "X"), (5, "b", long_text), (6, "b", long_text), (7, "a", "# " * 300)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, source string, text string, n int, good string")
    labels = spark.createDataFrame([(1, 1, None), (3, 1, 1), (3, 1, 1), (6, 0, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit(docs, labels) == apply_in_turn(docs.collect(), labels.collect())
    assert audit(docs.limit(0), labels) == {}


def test_orders_through_each_step_of_the_lattice():
    for filters in ("A", "ABC", "ABCDEF"):
        n, steps = len(filters), collections.Counter((state, k) for _, _, state, k in filter_audit.order_steps(filters))
        assert {(state, k): orders for state, k, orders in filter_audit.lattice_edges(filters)} == steps
        assert sum(steps.values()) == n * math.factorial(n)
