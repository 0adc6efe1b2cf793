"""Gapped spell orders and spell sets checked against brute-force counting."""

from collections import Counter
from itertools import combinations, product

from raidlens.operators import patterns

# Cast sequences per actor, made up for the test; 30 sequences so 3 is exactly a tenth.
SEQUENCES = ["ABC", "ACB", "AAB", "B", "CCA", "ABCD", "DBA", "AD", "BD", "CAB"] * 2 + [
    "E", "EA", "AE", "F", "FF", "ABF", "BA", "CA", "DC", "EB",
]


def seq_df(spark):
    rows = []
    for k, letters in enumerate(SEQUENCES):
        for i, letter in enumerate(letters):
            rows.append((1, k, f"P{k}-Realm", i, i, letter))
    return spark.createDataFrame(rows, "log_id bigint, encounter_no bigint, source string, cast_no bigint, line_no bigint, spell string")


def contains_in_order(seq: str, pattern: tuple) -> bool:
    it = iter(seq)
    return all(any(c == p for c in it) for p in pattern)


def test_gapped_sequences_match_brute_force(spark):
    got = {r["pattern_text"]: r["sequences"] for r in patterns.gapped_spell_sequences(seq_df(spark), 0.1, 3).collect()}
    alphabet = sorted(set("".join(SEQUENCES)))
    want = {}
    for n in (1, 2, 3):
        for pat in product(alphabet, repeat=n):
            k = sum(contains_in_order(s, pat) for s in SEQUENCES)
            if k / len(SEQUENCES) >= 0.1:
                want[" > ".join(pat)] = k
    assert got == want


def test_spell_sets_match_brute_force(spark):
    spells = spark.createDataFrame(
        [(1, k, f"P{k}-Realm", s) for k, letters in enumerate(SEQUENCES) for s in sorted(set(letters))],
        "log_id bigint, encounter_no bigint, source string, spell string",
    )
    got = {r["items_text"]: r["freq"] for r in patterns.spell_sets(spells, 0.1).collect()}
    baskets = [set(s) for s in SEQUENCES]
    counts = Counter()
    for b in baskets:
        for n in range(1, len(b) + 1):
            for combo in combinations(sorted(b), n):
                counts[combo] += 1
    want = {" + ".join(c): k for c, k in counts.items() if k / len(baskets) >= 0.1}
    assert got == want
