"""Statistical models of case counts: baselines, forecasts, peer groups and risk estimates."""
