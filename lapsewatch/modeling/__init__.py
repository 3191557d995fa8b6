"""Buyer features, churn classifiers and their evaluation."""
