"""Structured Streaming jobs that incrementally update warehouse tables.

The jobs accept arbitrarily late data, so none uses a watermark. Results are independent of
micro-batch boundaries and restarts. Each `start_...` function returns the running query. By default
it processes the available data and stops; with `every` (such as '5 minutes') it keeps running at
that trigger interval.
"""
