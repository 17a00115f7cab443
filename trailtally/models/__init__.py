"""Models trained on event data: churn, sign-up propensity, segmentation, forecasting and identity matching."""
