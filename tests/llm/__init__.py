"""Tests for the training-data operators. All texts, chat turns and credentials are synthetic."""
