"""Streaming and incremental maintenance of the fix, stay and count tables."""
