"""Dashboard feeds and analyses built on the models. Ratios are always computed from sums, never averaged."""
