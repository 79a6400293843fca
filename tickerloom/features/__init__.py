"""Labels, indicators and ratios, and the training table that combines them."""
