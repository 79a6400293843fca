"""The ticker-by-date panel: input cleaning, joins, price corrections and index membership."""
