"""Prepare a text corpus for training language models: filter, clean, deduplicate, mix and shard.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise:

- each input row is returned once, including duplicates and null ids; empty input gives no rows;
- null text is treated as empty, and text is never truncated;
- other columns pass through, but an added column overwrites an existing one with the same name.
"""
