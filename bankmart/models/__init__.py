"""Models trained on warehouse data: churn, fraud, segmentation, forecasting and recommendations."""
