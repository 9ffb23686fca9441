"""Writers for report files and incrementally updated tables."""
