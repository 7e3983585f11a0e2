"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it."""
