"""Training data preparation and classifier training, persistence and evaluation."""
