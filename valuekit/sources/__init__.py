"""Sources: the paged JSON feed log, CSV text exports and prediction files."""
