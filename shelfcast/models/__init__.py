"""Forecasting models: boosted trees trained across all series, additive models of daily totals, and their forecasts."""
