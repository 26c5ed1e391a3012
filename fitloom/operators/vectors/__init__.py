"""Word and document embeddings, and similarity search."""
