"""Readers: stored tables and the documents (HTML, JSON, CSV) inside them."""
