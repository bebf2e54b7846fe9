"""Streaming jobs that incrementally update stored results as readings and deliveries arrive.

Each call processes the data that has arrived since the last call with the same ``output_dir``,
then returns the stored result. Readings can arrive months late and must not be dropped, so there
is no watermark. State is kept in tables, which can grow beyond the capacity of a state store and
allow each micro-batch to be pre-aggregated before the shuffle.
"""
