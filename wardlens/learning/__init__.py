"""Binary classifiers and validation utilities for fitting many models on one DataFrame."""
