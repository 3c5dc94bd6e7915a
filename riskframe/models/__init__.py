"""Training, tuning, persistence and scoring of risk classifiers."""
