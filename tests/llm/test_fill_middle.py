"""Fill-in-the-middle examples against a version that reads one token at a time."""

import hashlib
import re

import numpy as np
import pyarrow as pa

from raidlens.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "\t\n ", "word", " word", "word ", "two words", "two  words \r\n", "é ß x\u0085y", "\x08 \x0e\x0d\x0c", "a\x00b \x00",
    "has <P> inside", "<", "< P>", "> <S", "x" * 8, "x" * 7 + " ", "x" * 8 + " y", "語 " * 50, "long text, " * 20_000, "a b c d e f g h i",
]


def expected(doc_id, text, seed=42):
    """n, form, prefix, middle and output by definition."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_the_definition_and_give_the_text_back(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS * 12)] + [(None, "no id at all", "clash", 1), (2**53 + 1, "a big id", "clash", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, first int")
    found = fill_middle.transformed(docs)
    found = found.withColumn("back", fill_middle.restored(found.output, found.form)).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "spm", "psm"}
    for r in found:
        doc = r["doc"]
        assert (r["n_tokens"], r["form"], r["prefix"], r["middle"], r["output"]) == expected(doc["doc_id"], doc["text"])
        assert r["back"] == (doc["text"] or "")
    assert sorted((r["doc"]["doc_id"] or -1) for r in found) == sorted((r[0] or -1) for r in rows)


def test_every_cut_of_random_bytes():
    make = np.random.default_rng(4)
    texts = ["".join(make.choice(list(" \t\rab<é語"), make.integers(0, 40))) for _ in range(400)]
    lists = [TOKEN.findall(t) for t in texts]
    array = pa.array([b"left out", *[t.encode() for t in texts]], pa.binary())[1:]
    for k in range(0, 40, 3):
        found = fill_middle.cut_places(array, pa.array([k] * 400), pa.array([0] * 400)).to_pylist()
        for tokens, at in zip(lists, found):
            assert at == {"n_tokens": len(tokens), "first": 0, "second": len("".join(tokens[: k % (len(tokens) + 1)]).encode())}


def test_no_documents(spark):
    assert fill_middle.transformed(spark.createDataFrame([], "doc_id long, text string")).collect() == []
