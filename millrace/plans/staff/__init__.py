"""Staff database processing: SQL dumps, constraints and department assignment periods."""
