"""Rotation mining on hand-built cast sequences, checked against brute force."""

import random
from collections import Counter

import pytest

from raidlens.operators import rotations


def sequences(spark, casts: dict[str, str]):
    rows = []
    for actor, letters in casts.items():
        for i, letter in enumerate(letters):
            rows.append((1, 1, actor, i, i * 2, letter))
    return spark.createDataFrame(rows, "log_id bigint, encounter_no bigint, source string, cast_no bigint, line_no bigint, spell string")


def brute(letters: str, min_len: int, max_len: int, k: int = 6):
    out = {}
    for n in range(min_len, max_len + 1):
        c = Counter(letters[i : i + n] for i in range(len(letters) - n + 1))
        out.update({" > ".join(run): s for run, s in c.items() if s >= k})
    return out


CASES = {"five": "ABCDE" * 6, "seven": "A" * 7, "six": "A" * 6, "mixed": "ABABCABABCABABCABABCABABCABABCXX"}


@pytest.fixture(scope="module")
def seq(spark):
    return sequences(spark, CASES)


def test_frequent_rotations_match_brute_force(seq):
    got = {}
    for r in rotations.frequent_rotations(seq, 2, 5).collect():
        got.setdefault(r["source"], {})[r["pattern_text"]] = r["support"]
    for actor, letters in CASES.items():
        assert got.get(actor, {}) == brute(letters, 2, 5), actor


def test_support_never_exceeds_prefix(seq):
    rows = rotations.frequent_rotations(seq, 2, 5).collect()
    support = {(r["source"], r["pattern_text"]): r["support"] for r in rows}
    for (actor, text), s in support.items():
        parts = text.split(" > ")
        if len(parts) > 2:
            assert support[(actor, " > ".join(parts[:-1]))] >= s


def test_longest_rotation(seq):
    got = {r["source"]: (r["n"], r["patterns"]) for r in rotations.longest_rotation(rotations.frequent_rotations(seq, 2, 5)).collect()}
    assert got["five"] == (5, 1) and got["seven"] == (2, 1) and "six" not in got


def test_maximal_rotations_unbounded(seq, spark):
    long_run = sequences(spark, {"pet": "A" * 40, "five": "ABCDE" * 6})
    got = {}
    for r in rotations.maximal_rotations(long_run).collect():
        got.setdefault(r["source"], set()).add((r["n"], r["pattern_text"], r["support"]))
    assert got["pet"] == {(35, " > ".join("A" * 35), 6)}
    assert got["five"] == {(5, "A > B > C > D > E", 6)}


def test_maximal_rotations_match_brute_force(spark):
    draw = random.Random(3)
    cases = CASES | {str(i): "".join(draw.choices("ABCD", [5, 3, 1, 1], k=draw.randrange(1, 60))) for i in range(30)}
    cases["no pair"] = "AbAcAdAeAfA"
    got = {}
    for r in rotations.maximal_rotations(sequences(spark, cases)).collect():
        assert r["n"] == len(r["pattern"])
        got.setdefault(r["source"], {})[r["pattern_text"]] = r["support"]
    for actor, letters in cases.items():
        longest = {}
        for n in range(1, len(letters) + 1):
            longest = brute(letters, n, n) or longest
        assert got.get(actor, {}) == longest, actor
    assert got["no pair"] == {"A": 6}


def test_occurrences_start_where_patterns_do(seq):
    pats = rotations.frequent_rotations(seq, 2, 5)
    occ = rotations.rotation_occurrences(seq, pats, 5).where("source = 'seven'").collect()
    assert sorted(r["cast_no"] for r in occ) == [0, 1, 2, 3, 4, 5]


def test_successors(seq):
    rows = {r["cast_no"]: r for r in rotations.cast_successors(seq).where("source = 'five'").collect()}
    assert (rows[0]["next_1"], rows[0]["next_4"]) == ("B", "E")
    assert rows[29]["next_1"] is None
