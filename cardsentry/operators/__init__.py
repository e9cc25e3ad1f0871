"""DataFrame-to-DataFrame operators: validation, features, the three rules and their cascade."""
