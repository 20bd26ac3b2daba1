"""Spark analytics and risk models for laboratory test records."""
