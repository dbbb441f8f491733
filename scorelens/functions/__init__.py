"""Column expressions shared by the operators: rules, score features, labels and exact statistics."""
