"""Connected components and shortest distances in graphs built from line-ups and player names."""
