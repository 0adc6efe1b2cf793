"""raidlens: combat-log analytics on Spark.

Raw client log lines go in; typed events, boss encounters, per-second raid
timelines, healing and damage meters, rotation patterns and reports come out.
Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so one job covers every log, fight and player at once.

Layout:

* ``functions``  column expressions: field splitting, time and amount typing
* ``sources``    table, text and CSV readers and the file writers
* ``operators``  the DataFrame operators (events, encounters, slices, meters,
                 timelines, rotations, pattern mining, statistics, quality)
* ``plans``      whole jobs over a folder of tables, one per published query
* ``streaming``  Structured Streaming ingest and live meters
"""

ENCOUNTER_KEY = ("log_id", "encounter_no")
