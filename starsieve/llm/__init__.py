"""Training-data operators for text corpora: identify, filter, deduplicate, tokenise, pack and search."""
