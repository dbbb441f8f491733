"""DataFrame-to-DataFrame operators: joins, cohort, comparison table, rules, statistics and models."""
