"""Pack tokenized documents into training sequences with a controlled mixture of sources."""
