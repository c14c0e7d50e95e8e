"""Build and maintain the daily-active (DAU) table, which holds each device's first startup per day."""
