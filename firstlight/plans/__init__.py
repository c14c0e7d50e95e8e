"""Helpers for tuning physical plans: staging, size-checked broadcasts and caching."""
