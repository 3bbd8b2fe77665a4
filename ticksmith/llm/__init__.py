"""Operators for preparing large text corpora: duplicates, quality, language,
toxicity, benchmark leaks, token counts, packing and web archives.

Each module holds one operator with its own general interface; ``jobs`` holds
the ready-made jobs over a folder of tables.
"""
