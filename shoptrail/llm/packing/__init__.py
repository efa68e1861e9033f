"""Pack related documents into training sequences using BM25 retrieval; see `sequences`."""
