"""DataFrame -> DataFrame building blocks of the broker analytics."""
