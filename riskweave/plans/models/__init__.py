"""Statistical models fitted to risk scores."""
