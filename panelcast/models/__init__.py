"""Regression forests and boosted trees on MLlib, with time-ordered tuning."""
