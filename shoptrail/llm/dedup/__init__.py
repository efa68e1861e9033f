"""Near-duplicate detection with MinHash signatures in an LSH forest; see `classes`."""
