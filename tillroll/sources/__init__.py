"""Readers and writers: stored tables, landed CSV text, API bodies, CSV folders."""
