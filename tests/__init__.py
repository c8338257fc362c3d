"""Tests of the bazaarflow library."""
