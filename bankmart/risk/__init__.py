"""Fraud metrics, transaction monitoring, device graphs and duplicate identity detection."""
