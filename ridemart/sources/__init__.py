"""Readers and writers: input tables, landed ride files, weather payloads and table sinks."""
