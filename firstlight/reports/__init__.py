"""Reports over the daily active users (DAU) table."""
