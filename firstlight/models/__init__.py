"""Forecasting, segmentation and prediction models trained on stored activity data."""
