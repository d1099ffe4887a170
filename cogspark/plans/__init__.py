"""Whole plans built from the operators: scoring, reports and models."""
