"""Data quality audits of the log, and diagnostics for tuning the cleaning and eligibility thresholds."""
