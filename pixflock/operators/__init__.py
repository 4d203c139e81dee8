"""DataFrame operators over images, vectors, clusterings and results."""
