"""Readers for feed tables, feed streams, landed streams and broker topics; console, text and keyed-table sinks."""
