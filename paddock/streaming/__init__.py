"""Structured Streaming jobs: archive lines into standings tables, and lap rows into laps led and de-duplicated laps."""
