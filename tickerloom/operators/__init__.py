"""General-purpose, skew-resistant DataFrame operators: no large group has to fit in one task."""
