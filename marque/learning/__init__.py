"""Training, evaluation and inference for classifiers that predict a label from a VIN."""
