"""Alternative models, which should replace the baseline only if they win a time-based backtest."""
