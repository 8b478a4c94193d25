"""Models learned from consent events."""
