"""Readers and writers: the line feed, the change feed, raw byte cells, the replica scan and the change log."""
