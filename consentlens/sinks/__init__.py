"""Writers: Parquet history snapshots, the current CSV extract and publishing both."""

__all__ = [
]
