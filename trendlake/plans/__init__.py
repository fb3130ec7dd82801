"""Jobs and queries over a folder of landing tables."""
