"""Splitting, assembling, fitting, tuning and scoring regression models with MLlib."""
