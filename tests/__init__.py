"""Tests for the spokeflow library."""
