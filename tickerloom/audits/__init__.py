"""Reports on the data itself: its quality, its biases, and the signal in single features."""
