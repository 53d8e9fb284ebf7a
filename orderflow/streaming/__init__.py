"""Structured Streaming jobs: landing folder to bronze, bronze to silver and quarantine,
silver to the keyed gold tables, each with its own checkpoint."""
