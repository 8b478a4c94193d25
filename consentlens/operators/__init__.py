"""DataFrame-to-DataFrame operators: deduplication, metrics, audits and analyses."""
