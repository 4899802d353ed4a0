"""Prediction and clustering models trained on the warehouse tables."""
