"""Structured Streaming jobs. Each ``start_*`` function returns a running
``StreamingQuery`` that keeps its position in a checkpoint folder and
writes its output exactly once, so it can be stopped and restarted."""
