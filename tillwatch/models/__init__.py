"""Statistical models trained on the audited data."""
