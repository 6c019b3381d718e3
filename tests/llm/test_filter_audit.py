"""The filter audit against a plain replay of every order, on small made-up rows."""

import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from civicflow.llm import filter_audit

RNG = np.random.default_rng(3)


def made_up_documents():
    """Texts on both sides of every bound, copies, odd spacing, and nulls in each column."""
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t ", "A", "a & b", "Ünï CÖDE é東", "x" * 3000]
    for n in (99, 100, 101, 300):
        texts += [" ".join(words[:n]), "\x0b".join(words[: n * 4 // 5] + words[: n // 5]), "\n ".join(words[: n // 2] * 2)]
        texts += [f"{texts[-3]} {'AB' * k}#" for k in (10, 40, 200)]
    texts += [str(t) for t in RNG.choice([t for t in texts if t], 60)]
    rows = [(i, t, [None, "en", "fr", ""][i % 4], i) for i, t in enumerate(texts)]
    return [*rows, (None, texts[8], "en", 1), (5, texts[9], "fr", 2), (5, texts[5], "fr", 2)]


def plain_audit(rows, labels):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, part, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text) is not None, i is not None and first[text] < i,
        ]
        parts.setdefault(part or "", []).append(({f for f, x in zip("ABCDE", failed) if x}, labels.get(i, (None, None))))
    found = {}
    for part, docs in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                fails = sum(name in d[0] for d in docs)
                total[name] += len(gone)
                found[part, "".join(order), step + 1] = [
                    len(left), len(gone), fails - len(gone), sum(d[0] == {name} for d in docs),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone),
                ]
        for (own, order, step), row in found.items():
            if own == part:
                row.append(total[order[step - 1]])
    return found


@pytest.mark.parametrize("bits", [filter_audit.HASH_BITS, 5])
def test_audit_matches_a_replay_of_every_order(spark, bits):
    # With 5 bits nearly all terms share their hash, and the counts stay right.
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed int").repartition(3)
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 90, 3)} | {4: (None, None)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    failures = filter_audit.document_failures(docs, "lang", bits)
    assert failures.count() == len(rows)
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.filter_orders(failures, table).collect()}
    assert got == plain_audit(rows, labels)


def test_term_rows_hold_every_count():
    texts = pa.array(["b a b", "", "a c\nc c"], pa.large_string())
    rows = filter_audit.term_rows(texts, {"a": -1})
    assert rows.sums.tolist() == [3, 0, 4] and rows.entries.tolist() == [2, 0, 2]
    assert rows.terms[0] == rows.terms[2] == -1 and rows.counts.tolist() == [1, 2, 1, 3]


def test_too_many_clashes_are_refused(spark, monkeypatch):
    docs = spark.createDataFrame([("a b c d",)], "text string")
    monkeypatch.setattr(filter_audit, "MOST_CLASHES", 3)
    with pytest.raises(ValueError, match="share a hash"):
        filter_audit.term_clashes(docs, 1)


def test_no_documents_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(filter_audit.document_failures(docs, "lang"), labels).count() == 0
