"""Prediction, forecasting and segmentation models trained on historical conversations."""
