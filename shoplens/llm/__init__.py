"""Preparation of language-model training data: identify, deduplicate, redact, score, shard,
tokenize and pack documents, each as a distributed DataFrame operator."""
