"""Models trained on the observations: forecasting, imputation, zoning and shift detection."""
