"""Training-corpus preparation: deduplication, language, scoring, packing and more.

Each module is one operator with its own interface; ``jobs`` applies them to
whole tables of a folder. Nothing outside this subpackage imports it.
"""
