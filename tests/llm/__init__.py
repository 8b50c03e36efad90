"""Tests for the text operators. All texts, secrets, PII and chat turns in these tests are synthetic."""
