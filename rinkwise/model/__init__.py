"""Goal-probability model and the training and scoring jobs."""
