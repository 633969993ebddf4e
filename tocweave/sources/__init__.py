"""Readers and writers: input tables, TOC documents, staging files and output tables."""
