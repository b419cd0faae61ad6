"""Prediction, forecasting and recommendation models trained on the viewing history."""
