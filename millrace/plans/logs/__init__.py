"""Jobs and queries for web server logs."""
