"""Operators for preparing large text corpora: archives, filtering,
de-duplication, decontamination, tokenizing and sharding."""
