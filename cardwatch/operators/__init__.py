"""DataFrame-to-DataFrame operators: validation, scaling, sampling, SMOTE, model, metrics."""
