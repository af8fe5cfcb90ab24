"""DataFrame -> DataFrame operators: session folds, word counts, JSON records, clicks."""
