"""Operations that prepare text, embeddings and web pages for training models."""
