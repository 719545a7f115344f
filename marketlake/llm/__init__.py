"""Corpus preparation for language-model training: filters, deduplication, decontamination and packing."""
