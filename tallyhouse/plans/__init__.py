"""Building blocks that keep query plans parallel on skewed data."""
