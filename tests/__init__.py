"""Tests for the feedmill library."""
