"""Delay models: inputs, deployed tree ensembles, training, evaluation and explainability."""
