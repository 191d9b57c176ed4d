"""Training, persistence and analysis of the gradient-boosted service-time model."""
