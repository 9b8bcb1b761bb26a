"""Readers and writers: raw fix exports, side tables and the job's CSV outputs."""
