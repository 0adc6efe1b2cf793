"""The audit of filters against a version that applies every order to every document."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from raidlens.llm import filter_audit

WORDS = [f"w{i}" for i in range(220)]
TEXTS = [
    None, "", "short", " ".join(WORDS), " ".join(WORDS) + "\x85é", " ".join(WORDS) + " #", " ".join(WORDS[:50] * 5), "AB " * 300, " ".join(WORDS).upper(),
    "a | b", " ".join(WORDS[:199]), " ".join(WORDS[:200]), "Word\x0bword " * 100 + "$",
]


def expected(docs, labels):
    """Counts by (part, order, step), one document at a time."""
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    out, shapley = {}, Counter()
    for part in {d[2] or "" for d in docs}:
        for order in permutations("ABCDE"):
            for step in range(5):
                out[part, "".join(order), step + 1] = Counter()
    for i, text, part in docs:
        text, part = text or "", part or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = set()
        bad |= {"A"} if len(words) < 200 else set()
        bad |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        bad |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
        bad |= {"D"} if re.search("[#$%&*|]", text) else set()
        if i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs):
            bad.add("E")
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order):
                row = out[part, "".join(order), step + 1]
                if f in bad:
                    row["redundant" if gone else "removed"] += 1
                    row["unique_fails"] += bad == {f}
                    if not gone:
                        row["good_lost"] += i in good
                        row["toxic_lost"] += i in toxic
                        shapley[part, f] += 1
                    gone = True
                row["kept"] += not gone
    for (part, order, step), row in out.items():
        row["shapley"] = shapley[part, order[step - 1]]
    return out


def test_audit_equals_every_order_applied_to_every_document(spark):
    docs = [(i * 7 % 40, t, [None, "en", "de", ""][i % 4]) for i, t in enumerate(TEXTS * 3)]
    docs += [(5, "short", "en"), (5, "short", "en"), (None, "short", "de"), (None, None, "en"), (docs[3][0], docs[3][1], "de")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 40, 2)] + [(2, None, 1), (2, 1, None), (None, 1, 1), (99, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    found = filter_audit.audited(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, mask string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        F.col("lang"),
    ).collect()
    want = expected(docs, labels)
    assert len(found) == len(want) == 600 * 3
    for r in found:
        row = want[r["part"], r["filter_order"], r["step"]]
        for column in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"):
            assert r[column] == row[column], (r, column)


def test_fields_hold_counts_beyond_32_bits():
    n = 2**62 + 5
    assert set(filter_audit.fields(n * filter_audit.KEPT[0])) == {n}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audited(docs, labels, F.col("lang")).collect() == []
