"""Column expressions and the business constants behind them. Nothing here runs a job."""
