"""Structured Streaming jobs: trade bars, clean trade landing, latest prices,
the live market board and incremental feature refresh.

Sinks are written per micro-batch under the batch id with ``foreachBatch``;
a replayed batch overwrites its own output, so results are exactly-once
across stops and restarts. Stream progress and operator state live in the
checkpoint folder.
"""
