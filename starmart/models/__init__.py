"""Models trained on sales data: forecasting, segmentation, propensity, recommendations and anomaly detection."""
