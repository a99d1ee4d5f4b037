"""Models and forecasts fitted on loan portfolio data."""
