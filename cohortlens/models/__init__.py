"""Feature preparation, training, comparison and persistence for five types of dropout classifier."""
