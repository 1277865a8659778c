"""Weather forecast skill, leakage-free features, baselines and backtests."""
