"""Reusable DataFrame operators: relational helpers, profiles, scaling,
factor models, clustering, metrics, models and explanations."""
