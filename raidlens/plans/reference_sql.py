"""Reference SQL (DuckDB dialect) for the core jobs, used to check them.

Each statement runs over the stored tables registered as views under their
own names (combat_log, log_files, ...). They restate the definitions plainly:
a single window per log is fine here, since they only check small tables.
"""

# The first field of an event line: M/d HH:mm:ss.SSS, spaces, event name.
_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3}) +([^ ]+)$"


def _part(col: str, i: int, cast: bool = True) -> str:
    expr = f"regexp_extract({col}, '{_PATTERN}', {i})"
    return f"TRY_CAST({expr} AS INTEGER)" if cast else expr


def _field(i: int) -> str:
    t = f"t[{i + 1}]"
    return f"nullif(CASE WHEN starts_with({t}, '\"') THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '')"


EVENTS_CTE = f"""
raw AS (SELECT DISTINCT log_id, line_no, line FROM combat_log),
tok AS (
  SELECT log_id, line_no, line, regexp_extract_all(',' || line, ',("[^"]*"|[^",][^,]*|)', 1) AS t
  FROM raw WHERE line IS NOT NULL
),
fld AS (
  SELECT log_id, line_no, line, {_field(0)} AS c0, {_field(2)} AS c2, {_field(10)} AS c10, {_field(25)} AS c25
  FROM tok WHERE array_to_string(t, ',') = line
),
parts AS (
  SELECT f.*, {_part('c0', 1)} AS mo, {_part('c0', 2)} AS d, {_part('c0', 3)} AS h,
         {_part('c0', 4)} AS mi, {_part('c0', 5)} AS s, {_part('c0', 6)} AS ms, {_part('c0', 7, cast=False)} AS name
  FROM fld f WHERE c0 IS NOT NULL AND regexp_matches(c0, '{_PATTERN}')
),
basis AS (
  SELECT log_id, arg_min(mo, line_no) AS ref_month
  FROM parts LEFT JOIN log_files USING (log_id)
  WHERE h < 24 AND mi < 60 AND s < 60
    AND try_cast(concat_ws('-', coalesce(start_year, 2026), mo, d) AS DATE) IS NOT NULL
  GROUP BY log_id
),
dated AS (
  SELECT p.*, coalesce(lf.start_year, 2026) + CASE WHEN p.mo < b.ref_month THEN 1 ELSE 0 END AS yr
  FROM parts p LEFT JOIN basis b USING (log_id) LEFT JOIN log_files lf USING (log_id)
  WHERE p.mo BETWEEN 1 AND 12 AND p.d >= 1 AND p.h < 24 AND p.mi < 60 AND p.s < 60
),
events AS (
  SELECT log_id, line_no, line, yr, c25,
         make_timestamp(yr, mo, d, h, mi, CAST(s AS DOUBLE)) + to_milliseconds(ms) AS ts,
         name AS event_type, c2 AS source, c10 AS spell,
         CASE WHEN regexp_matches(c25, '^-?[0-9]+$') THEN TRY_CAST(c25 AS BIGINT) END AS amount
  FROM dated WHERE d <= day(last_day(make_date(yr, mo, 1)))
)"""

ENCOUNTERS_CTE = EVENTS_CTE + """,
markers AS (
  SELECT log_id, line_no, ts, source AS boss,
         CASE WHEN contains(event_type, 'ENCOUNTER_START') THEN 'start' ELSE 'end' END AS kind
  FROM events WHERE contains(event_type, 'ENCOUNTER_START') OR contains(event_type, 'ENCOUNTER_END')
),
nexts AS (
  SELECT *, lead(kind) OVER w AS nk, lead(line_no) OVER w AS nl, lead(ts) OVER w AS nts
  FROM markers WINDOW w AS (PARTITION BY log_id ORDER BY line_no)
),
enc AS (
  SELECT log_id, CAST(row_number() OVER (PARTITION BY log_id ORDER BY line_no) AS BIGINT) AS encounter_no,
         boss, line_no AS start_line, nl AS end_line, ts AS start_ts, nts AS end_ts,
         CAST(epoch(date_trunc('second', nts)) - epoch(date_trunc('second', ts)) AS BIGINT) AS duration_s
  FROM nexts WHERE kind = 'start' AND nk = 'end'
),
fight AS (
  SELECT e.log_id, n.encounter_no, n.boss, n.duration_s, e.line_no, e.ts, e.event_type, e.source, e.spell, e.amount
  FROM events e JOIN enc n ON e.log_id = n.log_id AND e.ts > n.start_ts AND e.ts < n.end_ts
)"""


def _meter(kind: str) -> str:
    return f"""
  SELECT log_id, encounter_no, boss, source, CAST(SUM(amount) AS BIGINT) AS total, duration_s,
         CASE WHEN duration_s = 0 OR SUM(amount) IS NULL THEN NULL
              ELSE CAST(SUM(amount) AS DOUBLE) / duration_s END AS rate
  FROM fight
  WHERE ends_with(event_type, '{kind}') AND contains(source, '-') AND source <> boss
  GROUP BY log_id, encounter_no, boss, source, duration_s"""


def _timeline(kind: str, out: str) -> str:
    return f"""WITH {ENCOUNTERS_CTE}
SELECT log_id, encounter_no, date_trunc('second', ts) AS second, CAST(SUM(amount) AS BIGINT) AS {out}
FROM fight WHERE contains(lower(event_type), '{kind}')
GROUP BY log_id, encounter_no, date_trunc('second', ts)"""


COMBAT_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT log_id, line_no, ts, event_type, source, spell, amount FROM events"""

ENCOUNTERS_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT log_id, encounter_no, boss, start_line, end_line, start_ts, end_ts, duration_s,
       CAST(duration_s // 60 AS BIGINT) AS minutes, CAST(duration_s % 60 AS BIGINT) AS seconds
FROM enc"""

FIGHT_EVENTS_BY_TIME_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT * FROM fight"""

DPS_METER_SQL = f"WITH {ENCOUNTERS_CTE}" + _meter("DAMAGE")

HPS_METER_SQL = f"WITH {ENCOUNTERS_CTE}" + _meter("HEAL")

DPS_LEADERBOARD_SQL = f"""WITH {ENCOUNTERS_CTE}, meter AS ({_meter('DAMAGE')}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_id, encounter_no
                 ORDER BY rate DESC NULLS LAST, source ASC) AS BIGINT) AS rank FROM meter
)
SELECT * FROM ranked WHERE rank <= 1000"""

DAMAGE_TIMELINE_SQL = _timeline("damage", "dps")

HEALING_TIMELINE_SQL = _timeline("heal", "hps")

BOSS_FIGHT_STATS_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT e.boss, c.zone, CAST(COUNT(*) AS BIGINT) AS fights, CAST(COUNT(DISTINCT e.log_id) AS BIGINT) AS logs,
       MIN(e.duration_s) AS min_s, AVG(e.duration_s) AS mean_s, MAX(e.duration_s) AS max_s
FROM enc e LEFT JOIN boss_catalog c ON c.boss_name = e.boss
GROUP BY e.boss, c.zone"""

REFERENCE_SQL = {
    "combat_events": COMBAT_EVENTS_SQL,
    "encounters": ENCOUNTERS_SQL,
    "fight_events_by_time": FIGHT_EVENTS_BY_TIME_SQL,
    "damage_timeline": DAMAGE_TIMELINE_SQL,
    "healing_timeline": HEALING_TIMELINE_SQL,
    "boss_fight_stats": BOSS_FIGHT_STATS_SQL,
}

FIGHT_BY_LINE_CTE = ENCOUNTERS_CTE + """,
line_fight AS (
  SELECT e.log_id, n.encounter_no, n.boss, n.duration_s, e.line_no, e.ts, e.event_type, e.source, e.spell, e.amount, e.line
  FROM events e JOIN enc n ON e.log_id = n.log_id AND e.line_no > n.start_line AND e.line_no < n.end_line
),
casts AS (
  SELECT log_id, encounter_no, source, line_no, spell,
         CAST(row_number() OVER (PARTITION BY log_id, encounter_no, source ORDER BY line_no) - 1 AS BIGINT) AS cast_no
  FROM line_fight
  WHERE event_type = 'SPELL_DAMAGE' AND spell IS NOT NULL AND source IS NOT NULL AND NOT contains(source, boss)
)"""


def _line_totals(token: str) -> str:
    return f"""WITH {FIGHT_BY_LINE_CTE}
SELECT log_id, encounter_no, source, CAST(SUM(amount) AS BIGINT) AS total
FROM line_fight WHERE contains(line, '{token}') AND source IS NOT NULL AND NOT contains(source, boss)
GROUP BY log_id, encounter_no, source"""


FIGHT_EVENTS_BY_LINE_SQL = f"""WITH {FIGHT_BY_LINE_CTE}
SELECT log_id, encounter_no, boss, duration_s, line_no, ts, event_type, source, spell, amount FROM line_fight"""

DAMAGE_TOTALS_BY_LINE_SQL = _line_totals("_DAMAGE")

HEALING_TOTALS_BY_LINE_SQL = _line_totals("_HEAL")

UNPAIRED_MARKERS_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT m.log_id, m.line_no, m.ts, m.kind, m.boss FROM markers m
WHERE NOT EXISTS (SELECT 1 FROM enc n WHERE n.log_id = m.log_id AND m.line_no IN (n.start_line, n.end_line))"""

FIRST_ENCOUNTER_SQL = f"""WITH {ENCOUNTERS_CTE},
firsts AS (
  SELECT log_id,
         arg_min(line_no, line_no) FILTER (WHERE kind = 'start') AS start_line,
         arg_min(boss, line_no) FILTER (WHERE kind = 'start') AS boss,
         arg_min(ts, line_no) FILTER (WHERE kind = 'start') AS start_ts,
         arg_min(line_no, line_no) FILTER (WHERE kind = 'end') AS end_line,
         arg_min(ts, line_no) FILTER (WHERE kind = 'end') AS end_ts
  FROM markers GROUP BY log_id
),
paired AS (
  SELECT *, CAST(epoch(date_trunc('second', end_ts)) - epoch(date_trunc('second', start_ts)) AS BIGINT) AS duration_s
  FROM firsts WHERE start_line IS NOT NULL AND end_line IS NOT NULL
)
SELECT log_id, CAST(1 AS BIGINT) AS encounter_no, boss, start_line, end_line, start_ts, end_ts, duration_s,
       CAST(trunc(duration_s / 60) AS BIGINT) AS minutes, CAST(duration_s % 60 AS BIGINT) AS seconds
FROM paired"""

ACTIVE_SECONDS_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT DISTINCT log_id, encounter_no, date_trunc('second', ts) AS second FROM fight"""

RAID_SIZE_PER_FIGHT_SQL = f"""WITH {ENCOUNTERS_CTE},
players AS (SELECT * FROM fight WHERE contains(source, '-') AND source <> boss)
SELECT n.log_id, n.encounter_no,
       CAST(COUNT(DISTINCT p.source) AS BIGINT) AS players,
       CAST(COUNT(DISTINCT p.source) FILTER (WHERE ends_with(p.event_type, 'HEAL')) AS BIGINT) AS healers,
       CAST(COUNT(DISTINCT p.source) FILTER (WHERE ends_with(p.event_type, 'DAMAGE')) AS BIGINT) AS damagers
FROM enc n LEFT JOIN players p ON p.log_id = n.log_id AND p.encounter_no = n.encounter_no
GROUP BY n.log_id, n.encounter_no"""

FREQUENT_ROTATIONS_SQL = f"""WITH {FIGHT_BY_LINE_CTE},
runs AS (
  SELECT log_id, encounter_no, source, cast_no,
         [spell, lead(spell, 1) OVER w, lead(spell, 2) OVER w, lead(spell, 3) OVER w, lead(spell, 4) OVER w] AS nexts
  FROM casts WINDOW w AS (PARTITION BY log_id, encounter_no, source ORDER BY cast_no)
),
sized AS (
  SELECT log_id, encounter_no, source, n, nexts[1:n] AS pattern
  FROM runs, range(2, 6) AS r(n)
  WHERE nexts[n] IS NOT NULL
)
SELECT log_id, encounter_no, source, CAST(n AS BIGINT) AS n, pattern, array_to_string(pattern, ' > ') AS pattern_text,
       CAST(COUNT(*) AS BIGINT) AS support
FROM sized GROUP BY log_id, encounter_no, source, n, pattern HAVING COUNT(*) >= 6"""

NAME_LOOKUP_MATCHES_SQL = f"""WITH {EVENTS_CTE},
actors AS (SELECT DISTINCT log_id, source FROM events WHERE source IS NOT NULL)
SELECT l.lookup_id, l.log_id, a.source
FROM name_lookups l JOIN actors a ON a.log_id = l.log_id
WHERE l.name IS NOT NULL AND length(l.name) > 0 AND contains(lower(a.source), lower(l.name))"""

TERM_LINE_COUNTS_SQL = """
WITH raw AS (SELECT DISTINCT log_id, line_no, line FROM combat_log WHERE line IS NOT NULL)
SELECT l.lookup_id, l.log_id, l.name,
       CAST((SELECT COUNT(*) FROM raw r WHERE r.log_id = l.log_id AND contains(r.line, l.name)) AS BIGINT) AS n_lines
FROM name_lookups l WHERE l.name IS NOT NULL"""

MALFORMED_LINES_SQL = f"""WITH {EVENTS_CTE},
reasons AS (
  SELECT r.log_id, r.line_no, r.line,
    CASE
      WHEN r.line IS NULL OR regexp_matches(r.line, '^\\s*$') THEN 'blank'
      WHEN r.line = '{",".join(f"c{i}" for i in range(26))}' THEN 'header'
      WHEN f.line_no IS NULL THEN 'unclosed_quote'
      WHEN f.c0 IS NULL OR NOT regexp_matches(f.c0, '^([^ ]+) ([^ ]+) +([^ ]+)$') THEN 'bad_prefix'
      ELSE 'bad_time'
    END AS reason
  FROM raw r
  LEFT JOIN fld f ON f.log_id = r.log_id AND f.line_no = r.line_no
  WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.log_id = r.log_id AND e.line_no = r.line_no)
)
SELECT log_id, line_no, reason, line FROM reasons"""

REFERENCE_SQL.update(
    {
        "fight_events_by_line": FIGHT_EVENTS_BY_LINE_SQL,
        "unpaired_markers": UNPAIRED_MARKERS_SQL,
        "first_encounter": FIRST_ENCOUNTER_SQL,
        "active_seconds": ACTIVE_SECONDS_SQL,
        "raid_size_per_fight": RAID_SIZE_PER_FIGHT_SQL,
        "frequent_rotations": FREQUENT_ROTATIONS_SQL,
        "term_line_counts": TERM_LINE_COUNTS_SQL,
        "malformed_lines": MALFORMED_LINES_SQL,
    }
)

SLICE_DISAGREEMENTS_SQL = f"""WITH {FIGHT_BY_LINE_CTE},
l AS (SELECT log_id, encounter_no, line_no, ts FROM line_fight),
t AS (SELECT log_id, encounter_no, line_no, ts FROM fight)
SELECT log_id, encounter_no, line_no, 'line_only' AS side, ts FROM (SELECT * FROM l EXCEPT SELECT * FROM t)
UNION ALL
SELECT log_id, encounter_no, line_no, 'time_only' AS side, ts FROM (SELECT * FROM t EXCEPT SELECT * FROM l)"""

OUT_OF_ORDER_LINES_SQL = f"""WITH {EVENTS_CTE},
prior AS (
  SELECT log_id, line_no, ts,
         max(ts) OVER (PARTITION BY log_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM events
)
SELECT log_id, line_no, ts, prior_max_ts,
       CAST(epoch_ms(prior_max_ts) - epoch_ms(ts) AS BIGINT) AS lag_ms
FROM prior WHERE ts < prior_max_ts"""

EVENT_TYPE_HISTOGRAM_SQL = f"""WITH {ENCOUNTERS_CTE},
inside AS (SELECT DISTINCT log_id, line_no FROM fight)
SELECT e.log_id, e.event_type, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(i.line_no) AS BIGINT) AS in_fights, CAST(COUNT(e.amount) AS BIGINT) AS with_amount
FROM events e LEFT JOIN inside i ON i.log_id = e.log_id AND i.line_no = e.line_no
GROUP BY e.log_id, e.event_type"""

_TIMELINES_CTE = ENCOUNTERS_CTE + """,
dmg AS (
  SELECT log_id, encounter_no, date_trunc('second', ts) AS second, CAST(SUM(amount) AS BIGINT) AS dps
  FROM fight WHERE contains(lower(event_type), 'damage') GROUP BY ALL
),
hl AS (
  SELECT log_id, encounter_no, date_trunc('second', ts) AS second, CAST(SUM(amount) AS BIGINT) AS hps
  FROM fight WHERE contains(lower(event_type), 'heal') GROUP BY ALL
)"""

RAID_SERIES_SQL = f"""WITH {_TIMELINES_CTE},
origin AS (SELECT log_id, encounter_no, min(second) AS first_second FROM dmg GROUP BY ALL),
both_series AS (
  SELECT log_id, encounter_no, 'Damage' AS series, second, dps AS value FROM dmg
  UNION ALL SELECT log_id, encounter_no, 'Heal' AS series, second, hps AS value FROM hl
)
SELECT b.log_id, b.encounter_no, b.series, b.second,
       CAST(epoch(b.second) - epoch(o.first_second) AS BIGINT) AS elapsed_s, b.value
FROM both_series b LEFT JOIN origin o USING (log_id, encounter_no)"""

ROLLING_RAID_DPS_SQL = f"""WITH {_TIMELINES_CTE}
SELECT a.log_id, a.encounter_no, a.second,
       (SELECT coalesce(SUM(coalesce(b.dps, 0)), 0) FROM dmg b
        WHERE b.log_id = a.log_id AND b.encounter_no = a.encounter_no
          AND b.second BETWEEN a.second - INTERVAL 4 SECOND AND a.second) / 5.0 AS rolling_dps
FROM dmg a"""

PEAK_DAMAGE_WINDOW_SQL = f"""WITH {_TIMELINES_CTE},
windows AS (
  SELECT a.log_id, a.encounter_no, a.second AS window_start,
         (SELECT CAST(SUM(coalesce(b.dps, 0)) AS BIGINT) FROM dmg b
          WHERE b.log_id = a.log_id AND b.encounter_no = a.encounter_no
            AND b.second BETWEEN a.second AND a.second + INTERVAL 9 SECOND) AS window_damage
  FROM dmg a
)
SELECT log_id, encounter_no, window_start, window_damage FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id, encounter_no ORDER BY window_damage DESC, window_start) AS r
  FROM windows) WHERE r = 1"""


def _lookup_rate(kind: str) -> str:
    return f"""WITH {ENCOUNTERS_CTE},
matched AS (
  SELECT l.lookup_id, l.log_id, f.encounter_no, l.name, f.amount, f.duration_s
  FROM name_lookups l JOIN fight f ON f.log_id = l.log_id
  WHERE l.name IS NOT NULL AND length(l.name) > 0 AND contains(lower(f.event_type), '{kind}')
    AND contains(lower(f.source), lower(l.name))
)
SELECT lookup_id, log_id, encounter_no, name, CAST(COUNT(*) AS BIGINT) AS n_events, CAST(SUM(amount) AS BIGINT) AS total,
       CASE WHEN max(duration_s) = 0 OR SUM(amount) IS NULL THEN NULL ELSE CAST(SUM(amount) AS DOUBLE) / max(duration_s) END AS rate
FROM matched GROUP BY lookup_id, log_id, encounter_no, name HAVING COUNT(*) > 1"""


PLAYER_DPS_LOOKUP_SQL = _lookup_rate("damage")

PLAYER_HPS_LOOKUP_SQL = _lookup_rate("heal")

SPELL_DAMAGE_SHARE_SQL = f"""WITH {ENCOUNTERS_CTE},
rows_ AS (SELECT * FROM fight WHERE ends_with(event_type, 'DAMAGE') AND contains(source, '-') AND source <> boss),
per AS (
  SELECT log_id, encounter_no, source, spell, CAST(COUNT(*) AS BIGINT) AS events, CAST(SUM(amount) AS BIGINT) AS damage
  FROM rows_ GROUP BY log_id, encounter_no, source, spell
),
tot AS (SELECT log_id, encounter_no, source, SUM(amount) AS total FROM rows_ GROUP BY ALL)
SELECT p.log_id, p.encounter_no, p.source, p.spell, p.events, p.damage,
       CASE WHEN p.damage IS NULL OR t.total IS NULL OR t.total = 0 THEN NULL ELSE CAST(p.damage AS DOUBLE) / t.total END AS share
FROM per p JOIN tot t USING (log_id, encounter_no, source)"""

_METERS_CTE = ENCOUNTERS_CTE + f""",
dps AS ({_meter('DAMAGE')}),
hps AS ({_meter('HEAL')}),
players AS (SELECT log_id, encounter_no, source FROM dps UNION SELECT log_id, encounter_no, source FROM hps)"""

DAILY_ACTIVITY_SQL = f"""WITH {_METERS_CTE},
days AS (SELECT log_id, encounter_no, CAST(start_ts AS DATE) AS day FROM enc)
SELECT d.day, CAST(COUNT(*) AS BIGINT) AS encounters, CAST(COUNT(DISTINCT d.log_id) AS BIGINT) AS logs,
       CAST((SELECT COUNT(DISTINCT p.source) FROM players p JOIN days x USING (log_id, encounter_no) WHERE x.day = d.day) AS BIGINT) AS players,
       CAST((SELECT SUM(m.total) FROM dps m JOIN days x USING (log_id, encounter_no) WHERE x.day = d.day) AS BIGINT) AS damage
FROM days d GROUP BY d.day"""

LOG_SUMMARY_SQL = f"""WITH {_METERS_CTE}
SELECT f.log_id, f.file_name, f.uploader, f.region,
       CAST((SELECT COUNT(*) FROM enc n WHERE n.log_id = f.log_id) AS BIGINT) AS encounters,
       CAST((SELECT COUNT(DISTINCT n.boss) FROM enc n WHERE n.log_id = f.log_id) AS BIGINT) AS bosses,
       CAST((SELECT COUNT(DISTINCT p.source) FROM players p WHERE p.log_id = f.log_id) AS BIGINT) AS players,
       (SELECT min(e.ts) FROM events e WHERE e.log_id = f.log_id) AS first_ts,
       (SELECT max(e.ts) FROM events e WHERE e.log_id = f.log_id) AS last_ts
FROM log_files f"""

DUPLICATE_LINE_COPIES_SQL = """
SELECT log_id, line_no, CAST(COUNT(*) AS BIGINT) AS copies,
       (COUNT(DISTINCT coalesce(line, chr(0))) = 1) AS same_text
FROM combat_log GROUP BY log_id, line_no HAVING COUNT(*) > 1"""

REFERENCE_SQL.update(
    {
        "slice_disagreements": SLICE_DISAGREEMENTS_SQL,
        "out_of_order_lines": OUT_OF_ORDER_LINES_SQL,
        "event_type_histogram": EVENT_TYPE_HISTOGRAM_SQL,
        "raid_series": RAID_SERIES_SQL,
        "rolling_raid_dps": ROLLING_RAID_DPS_SQL,
        "peak_damage_window": PEAK_DAMAGE_WINDOW_SQL,
        "spell_damage_share": SPELL_DAMAGE_SHARE_SQL,
        "daily_activity": DAILY_ACTIVITY_SQL,
        "log_summary": LOG_SUMMARY_SQL,
        "duplicate_line_copies": DUPLICATE_LINE_COPIES_SQL,
    }
)

_ROTATIONS_CTE = FIGHT_BY_LINE_CTE + """,
runs AS (
  SELECT log_id, encounter_no, source, cast_no,
         [spell, lead(spell, 1) OVER w, lead(spell, 2) OVER w, lead(spell, 3) OVER w, lead(spell, 4) OVER w] AS nexts
  FROM casts WINDOW w AS (PARTITION BY log_id, encounter_no, source ORDER BY cast_no)
),
sized AS (
  SELECT log_id, encounter_no, source, cast_no, n, nexts[1:n] AS pattern FROM runs, range(2, 6) AS r(n)
  WHERE nexts[n] IS NOT NULL
),
frequent AS (
  SELECT log_id, encounter_no, source, CAST(n AS BIGINT) AS n, pattern, array_to_string(pattern, ' > ') AS pattern_text,
         CAST(COUNT(*) AS BIGINT) AS support
  FROM sized GROUP BY log_id, encounter_no, source, n, pattern HAVING COUNT(*) >= 6
)"""


def _frequent_of_length(n: int) -> str:
    return f"""WITH {_ROTATIONS_CTE}
SELECT log_id, encounter_no, source, n, pattern, pattern_text, support FROM frequent WHERE n = {n}"""


FREQUENT_PAIRS_SQL = _frequent_of_length(2)

FREQUENT_TRIPLES_SQL = _frequent_of_length(3)

CAST_SEQUENCES_SQL = f"""WITH {FIGHT_BY_LINE_CTE}
SELECT log_id, encounter_no, source, cast_no, line_no, spell FROM casts"""

CAST_SUCCESSORS_SQL = f"""WITH {FIGHT_BY_LINE_CTE}
SELECT log_id, encounter_no, source, cast_no, spell,
       lead(spell, 1) OVER w AS next_1, lead(spell, 2) OVER w AS next_2,
       lead(spell, 3) OVER w AS next_3, lead(spell, 4) OVER w AS next_4
FROM casts WINDOW w AS (PARTITION BY log_id, encounter_no, source ORDER BY cast_no)"""

LONGEST_ROTATION_SQL = f"""WITH {_ROTATIONS_CTE},
best AS (SELECT log_id, encounter_no, source, max(n) AS n FROM frequent GROUP BY ALL)
SELECT b.log_id, b.encounter_no, b.source, b.n, CAST(COUNT(*) AS BIGINT) AS patterns
FROM best b JOIN frequent f USING (log_id, encounter_no, source, n) GROUP BY b.log_id, b.encounter_no, b.source, b.n"""

RECURRING_ROTATIONS_SQL = f"""WITH {_ROTATIONS_CTE}
SELECT source, pattern_text, CAST(min(n) AS BIGINT) AS n, CAST(COUNT(DISTINCT (log_id, encounter_no)) AS BIGINT) AS fights,
       CAST(SUM(support) AS BIGINT) AS total_support
FROM frequent GROUP BY source, pattern_text HAVING COUNT(DISTINCT (log_id, encounter_no)) >= 3"""

SPELL_CASTS_SQL = f"""WITH {FIGHT_BY_LINE_CTE}
SELECT log_id, encounter_no, source, line_no, spell FROM casts"""

HPS_LEADERBOARD_SQL = f"""WITH {ENCOUNTERS_CTE}, meter AS ({_meter('HEAL')}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_id, encounter_no
                 ORDER BY rate DESC NULLS LAST, source ASC) AS BIGINT) AS rank FROM meter
)
SELECT * FROM ranked WHERE rank <= 1000"""

RATE_BARS_SQL = f"""WITH {_METERS_CTE},
bars AS (
  SELECT log_id, encounter_no, 'Heal' AS series, source, rate,
         row_number() OVER (PARTITION BY log_id, encounter_no ORDER BY rate DESC NULLS LAST, source) AS rank FROM hps
  UNION ALL
  SELECT log_id, encounter_no, 'Damage' AS series, source, rate,
         row_number() OVER (PARTITION BY log_id, encounter_no ORDER BY rate DESC NULLS LAST, source) AS rank FROM dps
)
SELECT log_id, encounter_no, series, CAST(rank AS BIGINT) AS rank, source, rate FROM bars WHERE rank <= 100"""

BOSS_TOP_PLAYERS_SQL = f"""WITH {_METERS_CTE},
ranked AS (
  SELECT boss, source, log_id, encounter_no, rate,
         row_number() OVER (PARTITION BY boss ORDER BY rate DESC, source, log_id, encounter_no) AS rank
  FROM dps WHERE rate IS NOT NULL
)
SELECT boss, CAST(rank AS BIGINT) AS rank, source, log_id, encounter_no, rate FROM ranked WHERE rank <= 10"""

PULL_OVER_PULL_DPS_SQL = f"""WITH {_METERS_CTE},
prev AS (
  SELECT *, lag(encounter_no) OVER w AS prev_encounter_no, lag(rate) OVER w AS prev_rate
  FROM dps WINDOW w AS (PARTITION BY log_id, boss, source ORDER BY encounter_no)
)
SELECT log_id, encounter_no, source, boss, rate, prev_encounter_no, prev_rate, rate - prev_rate AS change FROM prev"""

PLAYER_CAREER_SUMMARY_SQL = f"""WITH {_METERS_CTE},
fights AS (SELECT source, CAST(COUNT(*) AS BIGINT) AS fights FROM players GROUP BY source),
dmg AS (
  SELECT source, CAST(SUM(total) AS BIGINT) AS damage, max(rate) AS best_dps,
         arg_max(log_id, (rate, -log_id, -encounter_no)) FILTER (WHERE rate IS NOT NULL) AS best_log_id,
         arg_max(encounter_no, (rate, -log_id, -encounter_no)) FILTER (WHERE rate IS NOT NULL) AS best_encounter_no
  FROM dps GROUP BY source
),
heal AS (SELECT source, CAST(SUM(total) AS BIGINT) AS healing FROM hps GROUP BY source)
SELECT f.source, f.fights, d.damage, h.healing, d.best_dps, d.best_log_id, d.best_encounter_no
FROM fights f LEFT JOIN dmg d USING (source) LEFT JOIN heal h USING (source)"""

TOP_SPELLS_BY_BOSS_SQL = f"""WITH {ENCOUNTERS_CTE},
rows_ AS (SELECT * FROM fight WHERE ends_with(event_type, 'DAMAGE') AND contains(source, '-') AND source <> boss AND spell IS NOT NULL),
per AS (
  SELECT boss, spell, CAST(SUM(amount) AS BIGINT) AS damage, CAST(COUNT(DISTINCT (log_id, encounter_no)) AS BIGINT) AS encounters
  FROM rows_ GROUP BY boss, spell
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY boss ORDER BY damage DESC NULLS LAST, spell) AS rank FROM per)
SELECT boss, CAST(rank AS BIGINT) AS rank, spell, damage, encounters FROM ranked WHERE rank <= 10"""

ENCOUNTER_MARKERS_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT log_id, line_no, ts, kind, boss FROM markers"""

FIGHT_CHRONOLOGY_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT log_id, encounter_no,
       CAST(row_number() OVER (PARTITION BY log_id, encounter_no ORDER BY ts, line_no) AS BIGINT) AS position,
       line_no, ts, event_type, source, spell, amount
FROM fight"""

FIGHT_PREVIEW_SQL = f"SELECT * FROM ({FIGHT_CHRONOLOGY_SQL}) WHERE position <= 20"

DISTINCT_SPELLS_SQL = f"""WITH {ENCOUNTERS_CTE}
SELECT DISTINCT log_id, encounter_no, source, spell FROM fight
WHERE contains(lower(event_type), 'damage') AND source IS NOT NULL AND spell IS NOT NULL"""

REFERENCE_SQL.update(
    {
        "frequent_pairs": FREQUENT_PAIRS_SQL,
        "frequent_triples": FREQUENT_TRIPLES_SQL,
        "cast_sequences": CAST_SEQUENCES_SQL,
        "cast_successors": CAST_SUCCESSORS_SQL,
        "longest_rotation": LONGEST_ROTATION_SQL,
        "recurring_rotations": RECURRING_ROTATIONS_SQL,
        "spell_casts": SPELL_CASTS_SQL,
        "boss_top_players": BOSS_TOP_PLAYERS_SQL,
        "pull_over_pull_dps": PULL_OVER_PULL_DPS_SQL,
        "player_career_summary": PLAYER_CAREER_SUMMARY_SQL,
        "top_spells_by_boss": TOP_SPELLS_BY_BOSS_SQL,
        "encounter_markers": ENCOUNTER_MARKERS_SQL,
        "fight_chronology": FIGHT_CHRONOLOGY_SQL,
        "fight_preview": FIGHT_PREVIEW_SQL,
        "distinct_spells": DISTINCT_SPELLS_SQL,
    }
)

_ALL_FIELDS = ", ".join(f"{_field(i)} AS c{i}" for i in range(26))

SPLIT_FIELDS_SQL = f"""WITH raw AS (SELECT DISTINCT log_id, line_no, line FROM combat_log WHERE line IS NOT NULL),
tok AS (SELECT log_id, line_no, line, regexp_extract_all(',' || line, ',("[^"]*"|[^",][^,]*|)', 1) AS t FROM raw)
SELECT log_id, line_no, {_ALL_FIELDS} FROM tok WHERE array_to_string(t, ',') = line"""

EVENT_PREFIX_SQL = f"""WITH pre AS (SELECT log_id, line_no, c0 FROM ({SPLIT_FIELDS_SQL}) WHERE c0 IS NOT NULL)
SELECT log_id, line_no,
  CASE WHEN regexp_matches(c0, '^([^ ]+) ([^ ]+) +([^ ]+)$') THEN regexp_extract(c0, '^([^ ]+) ([^ ]+) +([^ ]+)$', 1) END AS date,
  CASE WHEN regexp_matches(c0, '^([^ ]+) ([^ ]+) +([^ ]+)$') THEN regexp_extract(c0, '^([^ ]+) ([^ ]+) +([^ ]+)$', 2) END AS time_of_day,
  CASE WHEN regexp_matches(c0, '^([^ ]+) ([^ ]+) +([^ ]+)$') THEN regexp_extract(c0, '^([^ ]+) ([^ ]+) +([^ ]+)$', 3) END AS event_type
FROM pre"""

EVENT_TIMESTAMPS_SQL = f"""WITH {EVENTS_CTE}
SELECT log_id, line_no, CAST(yr AS INTEGER) AS year, ts, date_trunc('second', ts) AS second FROM events"""

AMOUNT_RULES_SQL = f"""WITH {EVENTS_CTE}
SELECT log_id, line_no, c25 AS raw,
       CASE WHEN regexp_matches(c25, '^-?[0-9]+$') THEN TRY_CAST(c25 AS BIGINT) END AS as_long,
       coalesce(CASE WHEN regexp_matches(c25, '^-?[0-9]+$') THEN TRY_CAST(c25 AS BIGINT) END, 0) AS as_zero,
       CASE WHEN regexp_matches(c25, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(c25 AS DOUBLE) END AS as_double,
       coalesce(regexp_matches(c25, '^-?[0-9]+$') AND TRY_CAST(c25 AS INTEGER) IS NOT NULL, false) AS strict_ok
FROM events WHERE c25 IS NOT NULL"""

BOSS_DPS_PERCENTILES_SQL = f"""WITH {_METERS_CTE}
SELECT log_id, encounter_no, source, boss, rate,
       CAST(percent_rank() OVER (PARTITION BY boss ORDER BY rate) AS DOUBLE) AS pct
FROM dps WHERE rate IS NOT NULL"""

ACTOR_TOTALS_REPORT_SQL = f"""SELECT log_id, encounter_no, 'Heal' AS series, source, total FROM ({HEALING_TOTALS_BY_LINE_SQL})
UNION ALL SELECT log_id, encounter_no, 'Damage' AS series, source, total FROM ({DAMAGE_TOTALS_BY_LINE_SQL})"""

ROTATION_MINING_REPORT_SQL = f"""WITH {_ROTATIONS_CTE}
SELECT log_id, encounter_no, source, n, pattern_text, support FROM frequent"""

RAID_METER_REPORT_SQL = f"""SELECT log_id, encounter_no, boss, 'Heal' AS series, rank, source, total, rate FROM ({HPS_LEADERBOARD_SQL})
UNION ALL SELECT log_id, encounter_no, boss, 'Damage' AS series, rank, source, total, rate FROM ({DPS_LEADERBOARD_SQL})"""

LIVE_RAID_METER_SQL = f"""SELECT log_id, encounter_no, series, source, total, rate FROM (
  SELECT log_id, encounter_no, 'Heal' AS series, source, total, rate FROM ({HPS_METER_SQL})
  UNION ALL SELECT log_id, encounter_no, 'Damage' AS series, source, total, rate FROM ({DPS_METER_SQL}))"""

LIVE_ENCOUNTER_FEED_SQL = f"""SELECT log_id, encounter_no, boss, start_line, end_line, start_ts, end_ts, duration_s
FROM ({ENCOUNTERS_SQL})"""

REFERENCE_SQL.update(
    {
        "split_fields": SPLIT_FIELDS_SQL,
        "event_prefix": EVENT_PREFIX_SQL,
        "event_timestamps": EVENT_TIMESTAMPS_SQL,
        "amount_rules": AMOUNT_RULES_SQL,
        "boss_dps_percentiles": BOSS_DPS_PERCENTILES_SQL,
        "actor_totals_report": ACTOR_TOTALS_REPORT_SQL,
        "rotation_mining_report": ROTATION_MINING_REPORT_SQL,
        "raid_meter_report": RAID_METER_REPORT_SQL,
    }
)

ACTOR_EVENT_LOOKUP_SQL = f"""WITH {ENCOUNTERS_CTE},
searched AS (
  SELECT l.lookup_id, l.log_id, f.encounter_no, f.line_no, f.source, f.event_type, f.amount
  FROM name_lookups l JOIN fight f ON f.log_id = l.log_id
  WHERE l.name IS NOT NULL AND length(l.name) > 0 AND contains(lower(f.source), lower(l.name))
)
SELECT lookup_id, log_id, encounter_no, 'heal' AS kind, line_no, source, event_type, amount
FROM searched WHERE contains(lower(event_type), 'heal')
UNION ALL
SELECT lookup_id, log_id, encounter_no, 'damage' AS kind, line_no, source, event_type, amount
FROM searched WHERE contains(lower(event_type), 'damage')"""

LOG_QUALITY_REPORT_SQL = f"""WITH {ENCOUNTERS_CTE},
per_log AS (SELECT log_id, COUNT(*) AS rows_, COUNT(DISTINCT line_no) AS lines FROM combat_log GROUP BY log_id),
kinds AS (
  SELECT log_id,
         COUNT(*) FILTER (WHERE line IS NULL OR regexp_matches(line, '^\\s*$')) AS blank,
         COUNT(*) FILTER (WHERE line = '{",".join(f"c{i}" for i in range(26))}') AS header
  FROM raw GROUP BY log_id
),
ev AS (
  SELECT log_id, COUNT(*) AS events,
         COUNT(*) FILTER (WHERE (contains(event_type, 'DAMAGE') OR contains(event_type, 'HEAL')) AND amount IS NULL) AS bad_amount
  FROM events GROUP BY log_id
),
late AS (
  SELECT log_id, COUNT(*) AS late FROM (
    SELECT log_id, ts, max(ts) OVER (PARTITION BY log_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM events) WHERE ts < prior GROUP BY log_id
),
unpaired AS (
  SELECT m.log_id, COUNT(*) AS unpaired_markers FROM markers m
  WHERE NOT EXISTS (SELECT 1 FROM enc n WHERE n.log_id = m.log_id AND m.line_no IN (n.start_line, n.end_line))
  GROUP BY m.log_id
)
SELECT p.log_id, CAST(p.rows_ - p.lines AS BIGINT) AS copies, CAST(p.lines AS BIGINT) AS lines,
       CAST(coalesce(k.blank, 0) AS BIGINT) AS blank, CAST(coalesce(k.header, 0) AS BIGINT) AS header,
       CAST(coalesce(e.events, 0) AS BIGINT) AS events,
       CAST(p.lines - coalesce(k.blank, 0) - coalesce(k.header, 0) - coalesce(e.events, 0) AS BIGINT) AS malformed,
       CAST(coalesce(e.bad_amount, 0) AS BIGINT) AS bad_amount, CAST(coalesce(l.late, 0) AS BIGINT) AS late,
       CAST(coalesce(u.unpaired_markers, 0) AS BIGINT) AS unpaired_markers,
       EXISTS (SELECT 1 FROM log_files f WHERE f.log_id = p.log_id) AS in_catalog
FROM per_log p LEFT JOIN kinds k USING (log_id) LEFT JOIN ev e USING (log_id)
LEFT JOIN late l USING (log_id) LEFT JOIN unpaired u USING (log_id)"""

REFERENCE_SQL.update({"log_quality_report": LOG_QUALITY_REPORT_SQL})

PLAYER_ROTATION_SEARCH_SQL = f"""WITH {FIGHT_BY_LINE_CTE},
named AS (
  SELECT l.lookup_id, f.log_id, f.encounter_no, f.spell,
         row_number() OVER (PARTITION BY l.lookup_id, f.encounter_no ORDER BY f.line_no) AS cast_no
  FROM name_lookups l JOIN line_fight f ON f.log_id = l.log_id AND contains(f.line, l.name)
  WHERE length(l.name) > 0 AND f.event_type = 'SPELL_DAMAGE' AND f.spell IS NOT NULL
    AND f.source IS NOT NULL AND NOT contains(f.source, f.boss)
),
runs AS (
  SELECT lookup_id, log_id, encounter_no,
         [spell, lead(spell, 1) OVER w, lead(spell, 2) OVER w, lead(spell, 3) OVER w, lead(spell, 4) OVER w] AS nexts
  FROM named WINDOW w AS (PARTITION BY lookup_id, encounter_no ORDER BY cast_no)
)
SELECT lookup_id, log_id, encounter_no, CAST(n AS BIGINT) AS n, array_to_string(nexts[1:n], ' > ') AS pattern_text, COUNT(*) AS support
FROM runs, range(2, 6) AS r(n) WHERE nexts[n] IS NOT NULL GROUP BY lookup_id, log_id, encounter_no, n, nexts[1:n] HAVING COUNT(*) >= 6"""

REFERENCE_SQL["player_rotation_search"] = PLAYER_ROTATION_SEARCH_SQL

EVENT_STORE_REFRESH_SQL = f"""WITH {ENCOUNTERS_CTE},
early AS (SELECT DISTINCT log_id FROM log_files WHERE uploaded_at < TIMESTAMP '2027-01-01'),
spans AS (SELECT log_id, COUNT(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM events GROUP BY log_id),
fights AS (SELECT log_id, COUNT(*) AS encounters FROM enc GROUP BY log_id)
SELECT l.log_id, CASE WHEN early.log_id IS NULL THEN 2 ELSE 1 END AS refresh_no, coalesce(events, 0) AS events,
       coalesce(encounters, 0) AS encounters, first_ts, last_ts
FROM (SELECT DISTINCT log_id FROM combat_log) l LEFT JOIN early USING (log_id) LEFT JOIN spans USING (log_id) LEFT JOIN fights USING (log_id)"""

REFERENCE_SQL["event_store_refresh"] = EVENT_STORE_REFRESH_SQL

RAID_ATTENDANCE_SQL = f"""WITH {ENCOUNTERS_CTE},
pulled AS (SELECT g.guild, n.log_id, n.encounter_no, n.start_ts FROM enc n JOIN log_files g USING (log_id) WHERE g.guild IS NOT NULL),
present AS (
  SELECT DISTINCT p.guild, f.source AS player, p.log_id, p.encounter_no, p.start_ts
  FROM fight f JOIN pulled p USING (log_id, encounter_no)
  WHERE contains(f.source, '-') AND f.source IS DISTINCT FROM f.boss
)
SELECT guild, player, COUNT(*) AS attended, g.guild_pulls, COUNT(*) / g.guild_pulls AS share,
       COUNT(DISTINCT log_id) AS logs, MIN(start_ts) AS first_ts, MAX(start_ts) AS last_ts
FROM present JOIN (SELECT guild, COUNT(*) AS guild_pulls FROM pulled GROUP BY guild) g USING (guild)
GROUP BY guild, player, g.guild_pulls"""

BOSS_ABILITY_TIMERS_SQL = f"""WITH {ENCOUNTERS_CTE},
pulled AS (
  SELECT n.*, CASE WHEN regexp_matches(f.c3, '^-?[0-9]+$') THEN TRY_CAST(f.c3 AS BIGINT) END AS difficulty
  FROM enc n JOIN ({SPLIT_FIELDS_SQL}) f ON f.log_id = n.log_id AND f.line_no = n.start_line
),
uses AS (
  SELECT DISTINCT f.log_id, f.encounter_no, f.boss, p.difficulty, f.spell, epoch_ms(f.ts) - epoch_ms(p.start_ts) AS since_pull
  FROM fight f JOIN pulled p USING (log_id, encounter_no)
  WHERE f.event_type = 'SPELL_DAMAGE' AND f.source = f.boss AND f.spell IS NOT NULL
),
steps AS (SELECT *, lag(since_pull) OVER (PARTITION BY log_id, encounter_no, spell ORDER BY since_pull) AS earlier FROM uses)
SELECT boss, difficulty, spell,
       (SELECT COUNT(*) FROM pulled p WHERE p.boss = s.boss AND p.difficulty IS NOT DISTINCT FROM s.difficulty) AS pulls,
       COUNT(*) FILTER (earlier IS NULL) AS pulls_used, COUNT(*) AS uses,
       quantile_disc(since_pull, 0.5) FILTER (earlier IS NULL) AS first_ms,
       quantile_disc(since_pull - earlier, 0.5) FILTER (earlier IS NOT NULL) AS gap_ms
FROM steps s GROUP BY boss, difficulty, spell"""

RANKING_AUDIT_SQL = f"""WITH {ENCOUNTERS_CTE},
metered AS (
  SELECT *, CASE WHEN ends_with(event_type, 'HEAL') THEN 'Heal' ELSE 'Damage' END AS series FROM fight
  WHERE (ends_with(event_type, 'HEAL') OR ends_with(event_type, 'DAMAGE')) AND contains(source, '-') AND source <> boss
),
usuals AS (SELECT series, spell, quantile_disc(amount, 0.5) AS usual FROM metered WHERE amount IS NOT NULL GROUP BY series, spell),
marked AS (
  SELECT m.*, coalesce(u.usual > 0 AND m.amount::HUGEINT > 100 * u.usual::HUGEINT, false) AS suspect
  FROM metered m LEFT JOIN usuals u ON u.series = m.series AND u.spell IS NOT DISTINCT FROM m.spell
),
sums AS (
  SELECT log_id, encounter_no, series, source, boss, duration_s, COUNT(*) FILTER (suspect) AS suspects,
         CAST(SUM(amount) AS BIGINT) AS total, CAST(SUM(amount) FILTER (NOT suspect) AS BIGINT) AS clean_total
  FROM marked GROUP BY log_id, encounter_no, series, source, boss, duration_s
),
rates AS (SELECT *, total / nullif(duration_s, 0) AS rate, clean_total / nullif(duration_s, 0) AS clean_rate FROM sums),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_id, encounter_no, series ORDER BY rate DESC NULLS LAST, source) AS rank,
         row_number() OVER (PARTITION BY log_id, encounter_no, series ORDER BY clean_rate DESC NULLS LAST, source) AS clean_rank
  FROM rates
)
SELECT * FROM ranked WHERE suspects > 0"""

ANONYMIZED_LOG_EXPORT_SQL = f"""WITH {EVENTS_CTE},
pieces AS (
  SELECT log_id, line_no, unnest(t) AS token, generate_subscripts(t, 1) - 1 AS i
  FROM tok WHERE (log_id, line_no) IN (SELECT (log_id, line_no) FROM events)
),
texts AS (SELECT *, CASE WHEN starts_with(token, '"') THEN '"' ELSE '' END AS quote, trim(token, '"') AS text FROM pieces),
hidden AS (
  SELECT log_id, line_no, i,
         CASE WHEN i BETWEEN 1 AND 25 AND starts_with(text, 'Player-')
                OR i IN (2, 6) AND contains(text, '-') AND text NOT IN (SELECT boss_name FROM boss_catalog)
              THEN quote || 'Player-' || sha256('for trials only' || sha256('for trials only' || text)) || quote
              ELSE token END AS token
  FROM texts
)
SELECT log_id, line_no, string_agg(token, ',' ORDER BY i) AS line FROM hidden GROUP BY log_id, line_no"""

REFERENCE_SQL.update(
    {
        "raid_attendance": RAID_ATTENDANCE_SQL,
        "boss_ability_timers": BOSS_ABILITY_TIMERS_SQL,
        "ranking_audit": RANKING_AUDIT_SQL,
        "anonymized_log_export": ANONYMIZED_LOG_EXPORT_SQL,
    }
)


def _followers(size: int) -> str:
    return f"""(
  SELECT e.spell FROM listed e
  WHERE e.log_id = c.log_id AND e.encounter_no = c.encounter_no AND e.source = c.source AND e.cast_no < c.cast_no
    AND e.cast_no >= {size} AND c.cast_no >= {size} AND e.lasts[:{size}] = c.lasts[:{size}]
  GROUP BY e.spell ORDER BY COUNT(*) DESC, MAX(e.cast_no) DESC LIMIT 1)"""


NEXT_CAST_PREDICTION_SQL = f"""WITH {FIGHT_BY_LINE_CTE},
listed AS (
  SELECT c.*, n.start_ts < TIMESTAMP '2026-12-28' AS past, [lag(spell, 1) OVER w, lag(spell, 2) OVER w, lag(spell, 3) OVER w] AS lasts
  FROM casts c JOIN enc n USING (log_id, encounter_no)
  WINDOW w AS (PARTITION BY c.log_id, c.encounter_no, c.source ORDER BY c.cast_no)
),
follows AS (
  SELECT lasts[1] AS last, spell AS follower FROM listed WHERE past AND cast_no >= 1 GROUP BY lasts[1], spell
  QUALIFY row_number() OVER (PARTITION BY lasts[1] ORDER BY COUNT(*) DESC, spell) = 1
)
SELECT c.log_id, c.encounter_no, c.source, c.cast_no, c.spell,
       coalesce({_followers(3)}, {_followers(2)}, {_followers(1)}, f.follower,
                (SELECT spell FROM listed WHERE past GROUP BY spell ORDER BY COUNT(*) DESC, spell LIMIT 1), c.lasts[1]) AS predicted
FROM listed c LEFT JOIN follows f ON f.last = c.lasts[1] WHERE NOT c.past AND c.cast_no >= 1"""

REFERENCE_SQL["next_cast_prediction"] = NEXT_CAST_PREDICTION_SQL
