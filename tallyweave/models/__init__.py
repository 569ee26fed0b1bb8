"""Models trained on ledger data: account coding, forecasting, peer grouping, anomaly detection and matching."""
