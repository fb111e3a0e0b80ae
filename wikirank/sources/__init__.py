"""Readers and writers: dump files, the loader's tables, text layouts, run folders."""
