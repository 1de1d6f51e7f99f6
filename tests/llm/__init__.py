"""Tests for the training-data operators. All texts built here are synthetic."""
