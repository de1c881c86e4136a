"""Models trained on warehouse data: churn, loan default, customer segmentation and transaction anomaly detection."""
