"""Models trained on user-post comment activity and persisted for scoring without retraining."""
