"""DataFrame-to-DataFrame operators over the event log and the tables derived from it."""
