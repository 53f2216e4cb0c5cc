"""Jobs and queries for orders, line items and prices."""
