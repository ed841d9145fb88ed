"""Models trained on the shop's history. To avoid leakage, models that predict past a cutoff train only on earlier data."""
