"""Operators for preparing text corpora: licences, URLs, tokens, languages, toxicity, HTML, duplicates, secrets, chats, vectors.

Each module holds one operator with its own general interface. ``queries`` applies
them to a folder of tables (``documents``, ``pages``, ``benchmark``, ``labels``,
``embeddings``). No other part of the package imports this one.
"""
