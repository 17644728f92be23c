"""Car accident prediction for insured drivers: training, model lifecycle, scoring and diagnostics."""
