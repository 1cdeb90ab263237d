"""Relational building blocks: cleaning and splitting ratings, exact and
approximate top-k scoring, ranking metrics, ALS fitting and fold-in, catalog
and request-log analytics, and model checks."""
