"""Text jobs for building training data from a document corpus."""
