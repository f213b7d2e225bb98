"""Training sets and models that predict what users buy next, and when."""
