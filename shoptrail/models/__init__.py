"""Models trained on user behavior: segments, purchase propensity, recommendations, category names and forecasts."""
