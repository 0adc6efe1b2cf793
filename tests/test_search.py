"""Name searches in raw lines against a test of every search on every line. Lines and names are made up for the test."""

import itertools

from conftest import lines_df, mini_lines

from raidlens.operators import search
from raidlens.plans import rotations


def test_counts_equal_every_search_tested_on_every_line(spark):
    texts = ["Ana-Realm,x", 'say "Ana"', "a%b_c", "é ñ Ana", "", None, "ana", "  two  spaces", "c0,c1", "\\ back", "Bo,Ana-Realm"]
    lines = [(log, i, t) for log in (1, 2) for i, t in enumerate(texts[log - 1 :])]
    names = ["Ana", "An", "A", "Ana-Realm", "%", "_", '"', "", None, "é", " ", "  ", "nobody", "\\", ",", "Ana-", "Ana-X", "Ana"]
    searches = [(i, log, n) for i, (log, n) in enumerate(itertools.product((1, 2, 3), names))]
    df = spark.createDataFrame(searches, "lookup_id bigint, log_id bigint, name string")
    want = {i: sum(t is not None and log == own and n in t for own, _, t in lines) for i, log, n in searches if n is not None}
    got = {r["lookup_id"]: r["n_lines"] for r in search.term_line_counts(df, lines_df(spark, lines)).collect()}
    assert got == want
    held = {(r["log_id"], r["line_no"], r["name"]) for r in search.lines_with_names(lines_df(spark, lines), df, per_part=2).collect()}
    assert held == {(log, i, n) for log, i, t in lines for n in names if n and t and n in t}


def test_casts_by_player_and_by_line(spark, tmp_path):
    lines_df(spark, mini_lines()).write.parquet(f"{tmp_path}/combat_log.parquet")
    spark.createDataFrame([], "log_id bigint, start_year int").write.parquet(f"{tmp_path}/log_files.parquet")

    def casts(**choice):
        return sorted((r["source"], r["line_no"]) for r in rotations.spell_casts(spark, str(tmp_path), **choice).collect())

    assert casts(player="Ana-Realm") == [("Ana-Realm", 2), ("Ana-Realm", 4)]
    # Bo's blast hits Ana, so its line mentions both.
    assert casts(player="Ana-Realm", match="line") == [("Ana-Realm", 2), ("Ana-Realm", 4), ("Ana-Realm", 9)]
