"""Risk models, model evaluation and tuning, patient segmentation and rate forecasting."""
