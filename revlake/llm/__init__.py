"""Text operators for preparing training corpora at scale."""
