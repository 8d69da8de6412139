"""campuspulse: Spark jobs for real-time learning-platform analytics.

The library decodes change streams and logs of a school learning platform
(document-store oplog, relational binlog, room channel log, presence log and
web access log), enriches them with user, school and region data, and keeps
hourly homework, practice, messaging and activity metrics, live online
counts, and class start and end detection.

Every operator is a plain ``DataFrame -> DataFrame`` function, so the same
code serves batch backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
