"""Readers and writers: stored tables, lake objects, provider payloads, sinks."""
