"""Shared support for incremental jobs: stream execution, idempotent writes and event time."""
