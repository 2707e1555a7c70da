"""Corpus preprocessing for LLM training: filtering, deduplication, scanning, tokenization and sequence packing.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Several scan it more than once, so
materialize it first to avoid recomputing a long lineage. The rest of the library does not depend on this package.
"""
