"""Approximate analytics using compact, mergeable data sketches."""
