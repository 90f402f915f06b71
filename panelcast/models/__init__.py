"""Training, inference and explainability for the tree and seasonal models."""
