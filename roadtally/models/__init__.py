"""Statistical and ML models: sketches, resampling, fitted factors, forecasts and fault scores."""
