"""Weekly revenue forecasting per product: training data, model, backtests and saved runs."""
