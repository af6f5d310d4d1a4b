"""Models for scoring, segmentation, forecasting and log template mining."""
