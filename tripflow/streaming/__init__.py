"""Structured Streaming jobs: a running ledger sum and live trip counters."""
