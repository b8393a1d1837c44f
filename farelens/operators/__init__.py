"""DataFrame operators: preparation, features, model, metrics, messages."""
