"""Device engagement metrics: rolling actives, growth, retention, streaks and versions."""
