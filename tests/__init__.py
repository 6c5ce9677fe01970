"""Tests for the tractwise library."""
