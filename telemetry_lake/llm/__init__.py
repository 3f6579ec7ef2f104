"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, formatting, packing and sharding of documents."""
