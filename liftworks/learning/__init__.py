"""Model training and scoring.

All features are categorical, so users are first aggregated into counts per feature combination.
Fitting to those counts gives the same model as fitting to user-level rows, without rescanning
those rows on every iteration.
"""
