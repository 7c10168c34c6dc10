"""Structured Streaming jobs that keep tables current as events arrive.

Every job keeps its progress in a checkpoint folder and writes each micro-batch into its own
``batch_id=<n>`` partition with overwrite, so a batch replayed after a restart replaces its
own output instead of adding to it.  Keyed tables are change logs: the current row of a key
is its row from the latest batch (see :mod:`cartwheel.streaming.changelog`).
"""
