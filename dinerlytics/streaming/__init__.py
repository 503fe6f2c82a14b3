"""Streaming and incremental jobs: a live visit fact, live hourly revenue and
an incrementally merged guest view."""
