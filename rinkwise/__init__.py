"""rinkwise: shot-quality analytics for ice-hockey play-by-play on Apache Spark.

Subpackages:

* ``sources``: declared schemas, typed scans, typed loads, CSV export.
* ``functions``: column expressions (clock, strength, scopes, codes).
* ``operators``: DataFrame-to-DataFrame building blocks (versions, timeline,
  features, metrics, selection, keyed writes, run log).
* ``model``: goal-probability learner and the training and scoring jobs.
* ``streaming``: Structured Streaming jobs over the shot feed.
* ``plans``: one function per query, taking a session and a data folder.
"""

__version__ = "0.1.0"
