"""Feature encoding, model training, evaluation metrics and text models on MLlib."""
