"""Preparing text for training language models: formatting, filtering,
de-duplication and tokenizing of documents that may run to many terabytes."""
