"""Classification, forecasting, clustering and calibration models for hourly conditions."""
