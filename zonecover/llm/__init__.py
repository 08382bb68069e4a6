"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this subpackage. ``zonecover.llm.plans`` applies the
operators to the tables in a data folder.

Operators that add columns overwrite existing columns of the same name and preserve all others.
Invalid UTF-8 bytes are decoded as U+FFFD.
"""
