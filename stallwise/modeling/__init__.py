"""Training, saving, loading and applying the product classifiers."""
