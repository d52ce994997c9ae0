"""Model pipelines, early stopping, and the saved artifact with its manifest."""
