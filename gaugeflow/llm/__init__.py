"""Training data preparation for language models: filter, deduplicate, tokenize, pack and shard.

The operators take documents (``doc_id``, ``text``) or embeddings (``vec_id``, ``embedding``).
Nothing else in the library depends on this package.
"""
