"""Training, persistence, scoring and tracking for the pit classifier and lap-time forecaster."""
