"""Readers and writers: input tables, raw lines, post messages, stage and serving sinks."""
