"""Machine learning on historical data: classification, clustering, forecasting and anomaly detection."""
