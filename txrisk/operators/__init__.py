"""DataFrame operators: dictionaries, feature assembly, forest scoring, metrics, reports."""
