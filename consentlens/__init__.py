"""Consent analytics on Spark.

Reads web-consent events (hour-partitioned JSON Lines or Parquet), keeps the
latest copy of each event, decodes the consent token carried by every event,
and computes pageview, consent and per-visitor metrics by hour, site and
country (or any other keys), publishing each run as a Parquet history snapshot
and a current CSV extract. Around that report sit audits of the raw feed,
consent analyses, incremental and streaming variants, and approximate
versions for very large inputs.
"""

__version__ = "0.1.0"
