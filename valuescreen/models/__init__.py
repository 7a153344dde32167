"""Models trained on market-wide data: forecasting, imputation, style clustering and rule tuning."""
