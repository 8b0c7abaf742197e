"""Models trained on station-day data: daily profiles, similar-day search, forecasting, imputation and anomaly scoring."""
