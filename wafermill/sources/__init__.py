"""Readers for landed files: the landing tables and raw text files."""
