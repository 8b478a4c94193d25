"""Whole jobs: the consent report, configured runs, and incremental refreshes."""
