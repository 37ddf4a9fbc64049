"""Readers and writers: input tables, email CSV and text files, JSON batch envelopes, image records,
metric logs, centroid snapshots and model-state snapshots."""
