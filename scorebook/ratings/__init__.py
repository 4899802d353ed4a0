"""Team and player ratings that take the opposition into account."""
