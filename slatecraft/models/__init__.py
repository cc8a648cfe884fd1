"""Models fitted to game logs: ratings, forecasts, hitting styles and uncertainty estimates."""
