"""Quote-aware splitting, the first-field parts and the amount rules."""

from conftest import lines_df

from raidlens.functions.fields import HEADER_LINE
from raidlens.operators import events as ev


def split(spark, *texts):
    rows = [(1, i, t) for i, t in enumerate(texts)]
    got = ev.split_fields(lines_df(spark, rows)).orderBy("line_no").collect()
    return {r["line_no"]: r for r in got}


def test_quoted_comma_kept_and_quotes_removed(spark):
    r = split(spark, '12/16 20:00:00.000  ENCOUNTER_START,3102,"Gul\'ra, the Hollow King",14')[0]
    assert r["c2"] == "Gul'ra, the Hollow King"
    assert r["c3"] == "14"
    assert r["c4"] is None


def test_unclosed_quote_gives_no_row(spark):
    got = split(spark, 'a,"cut off here', 'a,"x"y,b', 'a,b"c,d')
    assert 0 not in got and 1 not in got
    # A quote that does not start a field is an ordinary character.
    assert got[2]["c1"] == 'b"c'


def test_empty_fields_null_and_extra_fields_dropped(spark):
    line = ",".join(["x"] + [""] * 3 + [str(i) for i in range(40)])
    r = split(spark, line, '""')
    assert r[0]["c0"] == "x" and r[0]["c1"] is None and r[0]["c25"] == str(21)
    assert r[1]["c0"] is None


def test_header_splits_like_any_line(spark):
    r = split(spark, HEADER_LINE)[0]
    assert r["c0"] == "c0" and r["c25"] == "c25"


def test_prefix_two_or_three_spaces(spark):
    rows = [(1, 0, "12/7 00:02:40.875  SPELL_DAMAGE,x"), (1, 1, "12/7 00:02:40.875   SPELL_HEAL,x"), (1, 2, "junk,x")]
    got = {r["line_no"]: r for r in ev.event_prefix(lines_df(spark, rows)).collect()}
    assert got[0]["event_type"] == "SPELL_DAMAGE" and got[1]["event_type"] == "SPELL_HEAL"
    assert got[0]["date"] == "12/7" and got[0]["time_of_day"] == "00:02:40.875"
    assert got[2]["event_type"] is None


def test_amount_rules(spark):
    def line(i, amount):
        return (1, i, ",".join(["12/16 20:00:00.000  SPELL_DAMAGE"] + ["0"] * 24 + [amount]))

    rows = [line(0, "nil"), line(1, "3000000000"), line(2, "12.0"), line(3, "-5"), line(4, "99999999999999999999")]
    decimals = {".5": 0.5, "-.5e1": -5.0, "12.": 12.0, "+5": 5.0, ".": None, "1.2.3": None, "-": None, "e5": None, "5e": None, "NaN": None}
    rows += [line(10 + i, text) for i, text in enumerate(decimals)]
    got = {r["line_no"]: r for r in ev.amount_rules(ev.parse_lines(lines_df(spark, rows))).collect()}
    assert {r["raw"]: r["as_double"] for n, r in got.items() if n >= 10} == decimals
    assert got[0]["as_long"] is None and got[0]["as_zero"] == 0 and got[0]["as_double"] is None
    assert got[1]["as_long"] == 3000000000 and not got[1]["strict_ok"]
    assert got[2]["as_long"] is None and got[2]["as_double"] == 12.0
    assert got[3]["as_long"] == -5 and got[3]["strict_ok"]
    assert got[4]["as_long"] is None and got[4]["as_double"] == 1e20


def test_malformed_reasons(spark):
    rows = [
        (1, 0, HEADER_LINE),
        (1, 1, "   "),
        (1, 2, None),
        (1, 3, '12/16 20:00:00.000  SPELL_DAMAGE,"cut'),
        (1, 4, "garbage text"),
        (1, 5, "13/40 20:00:00.000  SPELL_DAMAGE,x"),
        (1, 6, "2/29 20:00:00.000  SPELL_DAMAGE,x"),
        (1, 7, "12/16 20:00:00.000  SPELL_DAMAGE,x"),
    ]
    got = {r["line_no"]: r["reason"] for r in ev.malformed_lines(lines_df(spark, rows)).collect()}
    # 2026 is not a leap year, so 2/29 is impossible.
    assert got == {0: "header", 1: "blank", 2: "blank", 3: "unclosed_quote", 4: "bad_prefix", 5: "bad_time", 6: "bad_time"}
