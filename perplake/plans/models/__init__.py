"""Statistical and machine learning models trained on the cluster."""
