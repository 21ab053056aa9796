"""Fitted baselines and predictive models that take and return DataFrames."""
