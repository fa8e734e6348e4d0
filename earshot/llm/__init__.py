"""Text preprocessing for language-model training: filtering, deduplication, mixing and formatting.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
