"""Age, velocity, price, score and category features of integrated products."""
