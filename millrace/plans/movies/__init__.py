"""Jobs and queries for the catalogue and users of a movie rating site."""
