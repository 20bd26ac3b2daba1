"""Structured Streaming jobs.

Each `start_*` function watches an inbox folder, stores its checkpoint and results under
`output_dir`, and returns the running query. With a trigger `interval` such as "1 minute", the query
runs until it is stopped. Without one, it processes the available data and terminates; restarting
it resumes from the checkpoint.
"""
