"""Tests for the doorstep library."""
