"""Tests for graphweft."""
