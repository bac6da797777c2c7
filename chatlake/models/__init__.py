"""Prediction, forecasting and clustering models trained on conversations."""
