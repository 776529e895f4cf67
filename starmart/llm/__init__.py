"""Operators for preparing text corpora for language-model training: filtering, deduplication,
extraction, tokenization, counting and mixing. Each module holds one operator and the job that applies it."""
