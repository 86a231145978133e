"""Operators that prepare text corpora for training language models: page extraction, URL
filters, chat formatting, tokenised shards, near-duplicate search, fingerprints, toxicity,
sampled segmentation, sharding and benchmark decontamination."""
