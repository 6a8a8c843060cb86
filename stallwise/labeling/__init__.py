"""Rule-based and model-assisted product labeling: Hot Trend, Best Seller, Best Deal or Normal."""
