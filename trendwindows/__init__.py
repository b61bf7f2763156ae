"""Windowed counting and ranking over behaviour logs and text feeds, on Spark.

The package answers two families of questions:

* hot items: every few minutes of event time, which items were viewed most in
  the past hour, with exact tie rules, text leaderboards and approximate forms
  for catalogue-scale windows;
* windowed word counts: how often each word arrived per short window of
  arrival time, from ready-made lines or from raw connection bytes.

Every query is a ``DataFrame -> DataFrame`` composition of the operators in
:mod:`trendwindows.operators`, reading tables through
:mod:`trendwindows.sources`.  The same operators back the continuous jobs in
:mod:`trendwindows.streaming`.  :mod:`trendwindows.plans` binds them to table
folders: each plan function takes ``(spark, tables_dir)`` and returns a
DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
