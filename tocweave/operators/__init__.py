"""Relational operators over structures, edges, plans and the file index."""
